-- uses: load_run_history
SELECT folder, count(*) AS total_runs,
    count(*) FILTER (overall_status = 'CRITICAL') AS critical_runs,
    count(*) FILTER (overall_status = 'WARNING') AS warning_runs,
    count(*) FILTER (overall_status = 'OK') AS ok_runs,
    avg(high_severity) AS avg_high_severity, avg(medium_severity) AS avg_medium_severity,
    count(*) FILTER (alert_triggered) AS triggered_alerts
FROM load_run_history GROUP BY folder
