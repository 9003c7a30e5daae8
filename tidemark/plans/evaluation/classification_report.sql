-- uses: valid_scores
WITH classes AS (
    SELECT model_name, split_name, class_name,
        coalesce(avg((yes = wanted)::INT) FILTER (flagged = wanted), 0) AS precision_score,
        coalesce(avg((flagged = wanted)::INT) FILTER (yes = wanted), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1_score,
        count(*) FILTER (yes = wanted) AS support
    FROM valid_scores, (VALUES ('No', false), ('Yes', true)) names (class_name, wanted)
    WHERE yes IS NOT NULL GROUP BY model_name, split_name, class_name
)
FROM classes
UNION ALL
SELECT model_name, split_name, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
    sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT model_name, split_name, 'weighted avg', weighted_avg(precision_score, support),
    weighted_avg(recall_score, support), weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY model_name, split_name
