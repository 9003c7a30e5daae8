-- uses: complete_subscribers
SELECT churn, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS percentage,
    count(*) FILTER (row_id IN (SELECT row_id FROM complete_subscribers)) AS n_complete,
    CASE churn
        WHEN 'No' THEN 1
        WHEN 'Yes' THEN (
            SELECT count(*) FILTER (c.churn = 'No') / nullif(count(*) FILTER (c.churn = 'Yes'), 0)
            FROM complete_subscribers c
        ) END AS class_weight
FROM subscribers WHERE churn IS NOT NULL GROUP BY churn
