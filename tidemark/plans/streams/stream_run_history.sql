-- uses: load_run_history
SELECT run_at::DATE AS run_day, count(*) AS total_runs,
    count(*) FILTER (overall_status = 'CRITICAL') AS critical_runs,
    count(*) FILTER (overall_status = 'WARNING') AS warning_runs,
    count(*) FILTER (overall_status = 'OK') AS ok_runs,
    count(*) FILTER (alert_triggered) AS triggered_alerts,
    sum(samples_analyzed)::BIGINT AS samples_analyzed
FROM load_run_history GROUP BY ALL
