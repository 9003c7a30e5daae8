-- The report files that hold a JSON object with an ISO timestamp.
WITH parsed AS (
    SELECT file_id, folder, file_name, try_cast(file_text AS JSON) AS doc, doc ->> '$.timestamp' AS stamp
    FROM report_files
)
SELECT file_id, folder, file_name, doc, try_cast(
    regexp_extract(stamp, '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d(:?\d\d)?)?$', 1) AS TIMESTAMP
) AS reported_at
FROM parsed
WHERE reported_at IS NOT NULL
