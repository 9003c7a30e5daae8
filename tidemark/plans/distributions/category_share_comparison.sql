-- uses: batch_cells, training_cells
WITH own AS (
    SELECT batch_id, feature, coalesce(text, 'nan') AS category,
        count(*) / sum(count(*)) OVER (PARTITION BY batch_id, feature) AS share
    FROM batch_cells WHERE kind = 'categorical' GROUP BY batch_id, feature, category
), training AS (
    SELECT feature, coalesce(text, 'nan') AS category,
        count(*) / sum(count(*)) OVER (PARTITION BY feature) AS train_share
    FROM training_cells WHERE kind = 'categorical' GROUP BY feature, category
)
SELECT batch_id, feature,
    (row_number() OVER (PARTITION BY batch_id, feature ORDER BY category))::INT AS category_no,
    category, coalesce(train_share, 0) AS reference_share, coalesce(share, 0) AS batch_share
FROM own FULL JOIN (FROM training, (SELECT DISTINCT batch_id FROM batch_rows))
    USING (batch_id, feature, category)
QUALIFY category_no <= 8
