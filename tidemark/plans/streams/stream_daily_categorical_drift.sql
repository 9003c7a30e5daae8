-- uses: batch_cells
WITH dated AS (
    SELECT make_timestamp(epoch_us(recorded_at))::DATE AS event_day, feature, text AS category, 1 AS seen
    FROM batch_cells WHERE kind = 'categorical' AND recorded_at IS NOT NULL
), cells AS (
    SELECT event_day, feature, category, sum(seen) AS n,
        (sum(sum(seen)) OVER (PARTITION BY event_day, feature))::BIGINT AS total
    FROM (
        FROM dated
        UNION ALL
        SELECT event_day, feature, category, 0
        FROM (SELECT DISTINCT event_day FROM dated), profile_categories
    ) GROUP BY event_day, feature, category
)
SELECT event_day, feature, total AS n_rows, count(*) FILTER (proportion IS NULL) AS n_new,
    coalesce(max(abs(n / total - proportion)) FILTER (n > 0), 0) AS max_shift,
    sum((n / total + 1e-10) * ln((n / total + 1e-10) / (coalesce(proportion, 0) + 1e-10)))
        FILTER (category IS NOT NULL) AS psi,
    if(n_new = 0, sum(pow(n - proportion * total, 2) / (proportion * total)), NULL) AS chi2_statistic,
    CASE WHEN psi < 0.1 THEN 'LOW' WHEN psi < 0.25 THEN 'MEDIUM' ELSE 'HIGH' END AS psi_severity
FROM cells LEFT JOIN profile_categories USING (feature, category) GROUP BY event_day, feature, total
