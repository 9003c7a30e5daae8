-- uses: valid_scores
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_scores
    FROM valid_scores WHERE split_name = 'live' AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT customer_id, row_number() OVER (ORDER BY p DESC, customer_id) AS call_rank,
    score_id, scored_at, probability, n_scores
FROM latest WHERE p > 0.7
