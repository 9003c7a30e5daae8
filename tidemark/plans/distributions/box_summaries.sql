-- uses: batch_numbers
WITH boxes AS (
    SELECT batch_id, feature, count(*) AS n_values, avg(x) AS mean_value,
        quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75
    FROM batch_numbers GROUP BY ALL
), judged AS (
    SELECT *, q25 - 1.5 * (q75 - q25) - x > 1e-9 AS low, x - (q75 + 1.5 * (q75 - q25)) > 1e-9 AS high
    FROM boxes JOIN batch_numbers USING (batch_id, feature)
)
SELECT * EXCLUDE (x, low, high),
    min(x) FILTER (NOT low AND NOT high) AS whisker_low,
    max(x) FILTER (NOT low AND NOT high) AS whisker_high,
    count(*) FILTER (low) AS low_outliers, count(*) FILTER (high) AS high_outliers
FROM judged GROUP BY ALL
