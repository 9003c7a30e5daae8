-- uses: valid_scores
WITH accepted AS (
    SELECT score_id, customer_id, scored_at, probability FROM valid_scores
    WHERE split_name = 'live' AND customer_id IS NOT NULL
    QUALIFY scored_at = max(scored_at) OVER (PARTITION BY customer_id ORDER BY score_id)
), replacing AS (
    SELECT *, lag(probability) OVER (PARTITION BY customer_id ORDER BY score_id) AS previous_probability FROM accepted
)
SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score_id) AS alert_no
FROM replacing WHERE probability > 0.7 AND coalesce(previous_probability, 0) <= 0.7
