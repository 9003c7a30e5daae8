-- The metrics of every model and split. The ROC-AUC follows from the outcomes' mean ranks.
-- uses: valid_scores
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, split_name ORDER BY p)
        + (count(*) OVER (PARTITION BY model_name, split_name, p) - 1) / 2 AS mid_rank
    FROM valid_scores WHERE yes IS NOT NULL
)
SELECT model_name, split_name,
    count(*) FILTER (yes AND flagged) AS tp, count(*) FILTER (NOT yes AND flagged) AS fp,
    count(*) FILTER (yes AND NOT flagged) AS fn, count(*) FILTER (NOT yes AND NOT flagged) AS tn,
    (tp + tn) / count(*) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
    0.5 + (avg(mid_rank) FILTER (yes) - avg(mid_rank) FILTER (NOT yes)) / count(*) AS roc_auc
FROM ranked GROUP BY model_name, split_name
