-- uses: load_run_history
SELECT folder, run_name, file_id, run_at, overall_status, alert_level
FROM load_run_history WHERE run_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY folder, run_name ORDER BY run_at DESC, file_id DESC) = 1
