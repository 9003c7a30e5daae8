-- The writes that are named like a report, with their JSON object if they hold one.
SELECT file_id, folder, file_name, modified_at,
    CASE
        WHEN file_name GLOB 'drift_report_*.json' THEN 'drift'
        WHEN file_name GLOB 'combined_monitoring_report_*.json' THEN 'combined' END AS kind,
    if(json_type(try_cast(file_text AS JSON)) = 'OBJECT', try_cast(file_text AS JSON), NULL) AS doc
FROM report_files
WHERE kind IS NOT NULL
