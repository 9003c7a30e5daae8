-- The normal quantile is a rough start (Abramowitz and Stegun 26.2.23) and two Halley steps.
-- uses: batch_numbers
WITH RECURSIVE ranked AS (
    SELECT *, (row_number() OVER (drawn ORDER BY x) - 0.5) / count(*) OVER drawn AS u
    FROM batch_numbers WINDOW drawn AS (PARTITION BY batch_id, feature)
), quantiles (u, q, step) AS (
    SELECT u, sign(u - 0.5) * (
        t - (2.515517 + t * (0.802853 + t * 0.010328))
            / (1 + t * (1.432788 + t * (0.189269 + t * 0.001308)))
    ), 0
    FROM (SELECT DISTINCT u, sqrt(-2 * ln(least(u, 1 - u))) AS t FROM ranked)
    UNION ALL
    SELECT u, q - miss / (1 + q * miss / 2), step + 1
    FROM (
        SELECT *, sqrt(2 * pi()) * exp(q * q / 2) * CASE WHEN q = 0 THEN 0 ELSE 0.5 - u + sign(q) / 2
            * list_sum([exp((i + 0.5) * ln(q * q / 2) - q * q / 2 - lgamma(i + 1.5)) FOR i IN range(80)])
        END AS miss
        FROM quantiles WHERE step < 2
    )
), measured AS (
    SELECT batch_id, feature, avg(abs(x - mean_value - std_value * q)) AS wasserstein,
        CASE WHEN wasserstein > 0.5 THEN 'HIGH' WHEN wasserstein > 0.2 THEN 'MED' ELSE 'LOW' END AS grade,
        abs(avg(x) - mean_value) AS mean_shift,
        if(std_value > 0, stddev_pop(x) / std_value, 1) AS std_ratio
    FROM ranked JOIN (FROM quantiles WHERE step = 2) USING (u) JOIN profile_numeric USING (feature)
    GROUP BY batch_id, feature, mean_value, std_value HAVING count(*) >= 2
)
SELECT *,
    wasserstein / nullif(max(wasserstein) OVER batch, 0) AS wasserstein_norm,
    mean_shift / nullif(max(mean_shift) OVER batch, 0) AS mean_shift_norm,
    abs(std_ratio - 1) / greatest(max(abs(std_ratio - 1)) OVER batch, 0.1) AS std_ratio_norm,
    avg(wasserstein) OVER batch AS avg_wasserstein,
    avg(mean_shift) OVER batch AS avg_mean_shift,
    CASE WHEN avg_wasserstein > 0.5 THEN 'HIGH' WHEN avg_wasserstein > 0.2 THEN 'MODERATE' ELSE 'LOW' END
        AS verdict
FROM measured WINDOW batch AS (PARTITION BY batch_id)
