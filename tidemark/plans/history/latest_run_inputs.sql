-- uses: run_reports
WITH named AS (
    SELECT folder, file_id, reported_at AS run_at,
        nullif(doc ->> '$.input_metadata.reference_data_path', '') AS old_data,
        nullif(doc ->> '$.input_metadata.current_data_path', '') AS new_data
    FROM run_reports
)
SELECT folder, file_id, run_at,
    last_value(old_data IGNORE NULLS) OVER so_far AS reference_data_path,
    last_value(new_data IGNORE NULLS) OVER so_far AS current_data_path,
    old_data IS NOT NULL AND new_data IS NOT NULL AS names_both
FROM named WINDOW so_far AS (PARTITION BY folder ORDER BY run_at, file_id)
QUALIFY lead(file_id) OVER so_far IS NULL
