-- uses: batch_numbers
WITH means AS (
    SELECT batch_id, 100 * avg(x) FILTER (feature = 'senior_citizen') AS senior_percent,
        avg(x) FILTER (feature = 'tenure') AS avg_tenure
    FROM batch_numbers GROUP BY ALL
)
SELECT batch_id, count(*) AS n_rows, senior_percent, avg_tenure,
    100 * count(*) FILTER (internet_service = 'Fiber optic') / count(*) AS fiber_percent,
    count(*) FILTER (churn = 'Yes') AS churn_yes, count(*) FILTER (churn = 'No') AS churn_no
FROM batch_rows LEFT JOIN means USING (batch_id) GROUP BY ALL
