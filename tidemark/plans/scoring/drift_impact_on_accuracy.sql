-- uses: score_batches, drift_report_summary
WITH judged AS (
    SELECT overall_status, batch_id, churn = 'Yes' AS yes, predicted_churn = 1 AS flagged,
        churn_probability AS p,
        rank() OVER (PARTITION BY overall_status ORDER BY churn_probability)
            + (count(*) OVER (PARTITION BY overall_status, churn_probability) - 1) / 2 AS mid_rank
    FROM batch_rows JOIN score_batches USING (row_id, batch_id) JOIN drift_report_summary USING (batch_id)
    WHERE churn IN ('Yes', 'No')
)
SELECT overall_status, count(DISTINCT batch_id) AS n_batches, count(*) AS n_rows,
    avg(yes::INT) AS churn_rate, avg(p) AS mean_probability, avg((yes = flagged)::INT) AS accuracy,
    coalesce(avg(yes::INT) FILTER (flagged), 0) AS precision_score,
    coalesce(avg(flagged::INT) FILTER (yes), 0) AS recall_score,
    0.5 + (avg(mid_rank) FILTER (yes) - avg(mid_rank) FILTER (NOT yes)) / count(*) AS roc_auc
FROM judged GROUP BY ALL
