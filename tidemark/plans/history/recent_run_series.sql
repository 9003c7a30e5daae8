-- uses: load_run_history
SELECT folder, (row_number() OVER (PARTITION BY folder ORDER BY run_at, file_id))::INT AS series_no,
    file_id, run_at, overall_status, high_severity, medium_severity, samples_analyzed,
    alert_triggered, alert_level
FROM (
    FROM load_run_history
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY run_at DESC, file_id DESC) <= 50
)
