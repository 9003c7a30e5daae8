-- Each category that a batch or the profile has, for delivered batches and batches with rows.
-- uses: batch_cells
WITH sizes AS (
    SELECT batch_id, count(row_id) AS n_rows
    FROM batch_rows FULL JOIN batch_files USING (batch_id) GROUP BY batch_id
), listed AS (
    SELECT batch_id, feature, text AS category, 1 AS n FROM batch_cells WHERE kind = 'categorical'
    UNION ALL
    SELECT batch_id, feature, category, 0 FROM sizes, profile_categories
), counted AS (
    SELECT batch_id, feature, category, sum(n)::BIGINT AS n FROM listed GROUP BY ALL
)
SELECT counted.*, sizes.n_rows, proportion, if(n = 0, 0, n / sizes.n_rows) AS share
FROM counted JOIN sizes USING (batch_id) LEFT JOIN profile_categories USING (feature, category)
