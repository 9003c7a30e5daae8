WITH dated AS (
    SELECT ts::DATE AS event_day, event_type, if(isfinite(value), value, NULL) AS x,
        ts::DATE >= min(ts::DATE) OVER () + 7 AS later
    FROM events WHERE ts IS NOT NULL
), days AS (
    SELECT event_day, count(*) AS n_rows, avg(x) AS mean FROM dated WHERE later GROUP BY ALL
), week AS (
    SELECT avg(x) AS m, stddev_samp(x) AS s FROM dated WHERE NOT later
), week_shares AS (
    SELECT event_type, count(*) / sum(count(*)) OVER () AS r
    FROM dated WHERE NOT later AND event_type IS NOT NULL GROUP BY event_type
), cells AS (
    SELECT event_day, event_type, sum(d) AS d, sum(r) AS r
    FROM (
        SELECT event_day, event_type, count(*) / any_value(n_rows) AS d, 0 AS r
        FROM dated JOIN days USING (event_day) GROUP BY event_day, event_type
        UNION ALL
        SELECT event_day, event_type, 0, r FROM days, week_shares
    ) GROUP BY ALL
), types AS (
    SELECT event_day, count(*) FILTER (r = 0) AS n_new,
        coalesce(max(abs(d - r)) FILTER (d > 0 AND r > 0), 0) AS max_shift,
        coalesce(sum((d + 1e-10) * ln((d + 1e-10) / (r + 1e-10))) FILTER (event_type IS NOT NULL), 0)
            AS psi
    FROM cells GROUP BY event_day
)
SELECT event_day, n_rows, if(s > 0, abs(mean - m) / s, 0 * (mean + m)) AS z_score, n_new, max_shift, psi,
    CASE WHEN z_score < 1 THEN 'LOW' WHEN z_score < 2.5 THEN 'MEDIUM' ELSE 'HIGH' END AS value_severity,
    CASE WHEN psi < 0.1 THEN 'LOW' WHEN psi < 0.25 THEN 'MEDIUM' ELSE 'HIGH' END AS psi_severity
FROM days JOIN types USING (event_day), week
