-- The largest gap between each batch's sorted numbers and the training normal curve.
-- uses: batch_numbers
WITH curve AS (
    SELECT feature, x, (x - mean_value) / std_value AS z, (1 + sign(z) * CASE
        WHEN z = 0 OR abs(z) > 9 THEN 1
        ELSE list_sum([exp((i + 0.5) * ln(z * z / 2) - z * z / 2 - lgamma(i + 1.5)) FOR i IN range(120)])
    END) / 2 AS cdf
    FROM (SELECT DISTINCT feature, x FROM batch_numbers) JOIN profile_numeric USING (feature)
    WHERE std_value > 0
), ranked AS (
    SELECT *, row_number() OVER (drawn ORDER BY x) AS i, count(*) OVER drawn AS n
    FROM batch_numbers JOIN curve USING (feature, x)
    WINDOW drawn AS (PARTITION BY batch_id, feature)
)
SELECT batch_id, feature, n AS n_values, max(greatest(i / n - cdf, cdf - (i - 1) / n)) AS ks_statistic
FROM ranked GROUP BY ALL
