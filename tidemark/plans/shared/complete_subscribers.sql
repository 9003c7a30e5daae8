-- The training rows that have all nineteen features and some churn value.
-- uses: training_cells
SELECT * FROM subscribers
WHERE churn IS NOT NULL AND row_id IN (
    SELECT row_id FROM training_cells
    GROUP BY row_id HAVING bool_and(if(kind = 'numeric', x IS NOT NULL, text IS NOT NULL))
)
