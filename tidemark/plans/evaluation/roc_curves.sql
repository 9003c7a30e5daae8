-- uses: valid_scores
WITH counts AS (
    SELECT model_name, p, count(*) FILTER (yes) AS pos, count(*) FILTER (NOT yes) AS neg
    FROM valid_scores WHERE split_name = 'test' AND yes IS NOT NULL GROUP BY ALL
)
SELECT model_name, row_number() OVER down - 1 AS point_no, p AS threshold,
    (sum(pos) OVER down)::BIGINT AS true_positives, (sum(neg) OVER down)::BIGINT AS false_positives,
    true_positives / sum(pos) OVER model AS tpr, false_positives / sum(neg) OVER model AS fpr
FROM (FROM counts UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM counts)
WINDOW model AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY p DESC NULLS FIRST)
QUALIFY sum(pos) OVER model > 0 AND sum(neg) OVER model > 0
