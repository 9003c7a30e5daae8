-- Every churner meets every stayer.
WITH latest AS (
    SELECT model_name, customer_id, probability AS p, churn = 'Yes' AS yes FROM score_log
    WHERE split_name = 'test' AND customer_id IS NOT NULL AND probability BETWEEN 0 AND 1 AND churn IN ('Yes', 'No')
    QUALIFY row_number() OVER (PARTITION BY model_name, customer_id ORDER BY scored_at DESC, score_id DESC) = 1
), shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, customer_id, yes, a.p AS p_a, b.p AS p_b
    FROM latest a JOIN latest b USING (customer_id, yes) WHERE a.model_name < b.model_name
), meetings AS (
    SELECT model_a, model_b, unnest([c.customer_id, s.customer_id]) AS customer_id,
        (1 + sign(c.p_a - s.p_a)) / 2 AS won_a, (1 + sign(c.p_b - s.p_b)) / 2 AS won_b
    FROM shared c JOIN shared s USING (model_a, model_b) WHERE c.yes AND NOT s.yes
), placements AS (
    SELECT model_a, model_b, customer_id, avg(won_a) AS a, avg(won_b) AS b FROM meetings GROUP BY ALL
)
SELECT model_a, model_b, count(*) AS n_customers,
    count(*) FILTER ((p_a > 0.5) = yes AND (p_b > 0.5) <> yes) AS only_a_right,
    count(*) FILTER ((p_b > 0.5) = yes AND (p_a > 0.5) <> yes) AS only_b_right,
    avg(a) FILTER (yes) AS auc_a, avg(b) FILTER (yes) AS auc_b,
    sqrt(
        var_samp(a - b) FILTER (yes) / count(*) FILTER (yes)
        + var_samp(a - b) FILTER (NOT yes) / count(*) FILTER (NOT yes)
    ) AS std_error,
    CASE WHEN abs(auc_a - auc_b) > 1.96 * std_error THEN if(auc_a > auc_b, model_a, model_b) END AS winner
FROM shared LEFT JOIN placements USING (model_a, model_b, customer_id) GROUP BY model_a, model_b
