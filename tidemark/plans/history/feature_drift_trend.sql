-- uses: drift_entries
SELECT date_trunc('week', reported_at)::DATE AS week_start, kind, feature, count(*) AS n_reports,
    count(*) FILTER (severity = 'LOW') AS n_low, count(*) FILTER (severity = 'MEDIUM') AS n_medium,
    count(*) FILTER (severity = 'HIGH') AS n_high,
    count(*) FILTER (status IN ('MISSING', 'NO_DATA')) AS n_unmeasured,
    (n_medium + n_high) / n_reports AS drift_rate, avg(psi) AS avg_psi, max(psi) AS max_psi
FROM drift_entries GROUP BY week_start, kind, feature
