-- uses: customer_features, batch_numbers, training_numbers, binned_psi
WITH training AS (
    SELECT feature, avg(x) AS m, stddev_samp(x) AS s, NOT (min(x) = 0 AND max(x) = 1) AS ks_included
    FROM training_numbers GROUP BY feature
), curve AS (
    SELECT *, if(s > 0, (x - m) / s, NULL) AS z, (1 + sign(z) * CASE
        WHEN z = 0 OR abs(z) > 9 THEN 1
        ELSE list_sum([exp((i + 0.5) * ln(z * z / 2) - z * z / 2 - lgamma(i + 1.5)) FOR i IN range(120)])
    END) / 2 AS cdf
    FROM (SELECT DISTINCT feature, x FROM batch_numbers) JOIN training USING (feature)
), ranked AS (
    SELECT *, row_number() OVER (drawn ORDER BY x) AS i, count(*) OVER drawn AS n
    FROM batch_numbers JOIN curve USING (feature, x)
    WINDOW drawn AS (PARTITION BY batch_id, feature)
), measured AS (
    SELECT batch_id, feature, ks_included, if(s > 0, abs(avg(x) - m) / s, 0) AS z_score,
        max(greatest(i / n - cdf, cdf - (i - 1) / n)) AS ks_statistic
    FROM ranked GROUP BY batch_id, feature, ks_included, m, s
)
SELECT batch_id, feature, z_score, ks_statistic, psi, ks_included, CASE
    WHEN z_score IS NULL OR z_score >= 2.5 OR psi >= 0.25 OR (ks_included AND ks_statistic >= 0.5)
        THEN 'HIGH'
    WHEN z_score >= 1.5 OR psi >= 0.1 OR (ks_included AND ks_statistic >= 0.3) THEN 'MEDIUM'
    ELSE 'LOW' END AS severity
FROM (SELECT DISTINCT batch_id, feature FROM batch_rows, customer_features WHERE kind = 'numeric')
LEFT JOIN measured USING (batch_id, feature)
LEFT JOIN (FROM binned_psi WHERE bin_no = 1) USING (batch_id, feature)
