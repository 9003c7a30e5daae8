-- uses: training_cells, clean_training_rows
WITH cells AS (
    FROM training_cells JOIN (SELECT row_id, label FROM clean_training_rows) USING (row_id)
), levels AS (
    FROM (SELECT DISTINCT feature, text AS level FROM cells WHERE kind = 'categorical')
    QUALIFY level > min(level) OVER (PARTITION BY feature)
)
SELECT row_id, label, list(coalesce(x, (text = level)::DOUBLE) ORDER BY feature_no, level) AS inputs,
    coalesce(list(feature || '_' || level ORDER BY feature_no) FILTER (text = level), []) AS active_inputs
FROM cells LEFT JOIN levels USING (feature) WHERE kind = 'numeric' OR level IS NOT NULL
GROUP BY ALL
