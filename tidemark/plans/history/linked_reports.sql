-- Each run with the last written drift report of the name that it gives.
-- uses: readable_reports, load_run_history
SELECT runs.file_id, max(reports.file_id) AS report_id
FROM load_run_history runs JOIN readable_reports reports ON detailed_report = reports.folder || '/' || file_name
WHERE file_name GLOB 'drift_report_*.json' GROUP BY ALL
