-- uses: valid_scores
WITH weekly AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(scored_at)))::DATE AS week_start
    FROM valid_scores WHERE split_name = 'live'
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, week_start, yes IS NULL ORDER BY p)
        + (count(*) OVER (PARTITION BY model_name, week_start, yes IS NULL, p) - 1) / 2 AS mid_rank
    FROM weekly
)
SELECT model_name, week_start, count(*) AS n_scores, avg(p) AS mean_p,
    avg((p > 0.7)::INT) AS high_risk_share, count(yes) AS n_labelled, avg(yes::INT) AS churn_rate,
    avg((yes = flagged)::INT) AS accuracy,
    0.5 + (avg(mid_rank) FILTER (yes) - avg(mid_rank) FILTER (NOT yes)) / count(yes) AS roc_auc
FROM ranked GROUP BY ALL
