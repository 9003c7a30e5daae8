-- uses: batch_cells, training_cells
WITH cells AS (
    SELECT batch_id, feature, kind, text, x FROM batch_cells
    UNION ALL
    SELECT NULL, feature, kind, text, x FROM training_cells
), shots AS (
    SELECT batch_id, feature, kind, avg(x) AS mean, stddev_samp(x) AS std
    FROM cells WHERE kind = 'numeric' GROUP BY ALL
    UNION ALL BY NAME
    SELECT batch_id, feature, kind, coalesce(text, 'nan') AS top,
        count(*) / sum(count(*)) OVER (PARTITION BY batch_id, feature) AS share
    FROM cells WHERE kind = 'categorical' GROUP BY batch_id, feature, kind, top
    QUALIFY row_number() OVER (PARTITION BY batch_id, feature ORDER BY count(*) DESC, top) = 1
), pairs AS (
    SELECT batch_id,
        if(reference_batch_id IN (SELECT batch_id FROM batch_rows), reference_batch_id, NULL) AS base
    FROM batch_files
)
SELECT own.batch_id, own.feature, own.kind, if(base IS NULL, 'training', 'batch') AS reference_kind,
    other.mean AS reference_mean, other.std AS reference_std,
    own.mean AS current_mean, own.std AS current_std,
    other.top AS reference_top, own.top AS current_top,
    other.share AS reference_top_share, own.share AS current_top_share
FROM pairs JOIN shots own USING (batch_id)
LEFT JOIN shots other ON other.batch_id IS NOT DISTINCT FROM base AND other.feature = own.feature
