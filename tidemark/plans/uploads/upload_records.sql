-- The fields of every record of every upload; record 0 is the header.
WITH lines AS (
    SELECT upload_id, regexp_extract_all(
        regexp_replace(file_text, '^\x{FEFF}', ''), '(?:[^"\r\n]|\r[^\n]|"[^"]*")+'
    ) AS records
    FROM csv_uploads
), numbered AS (
    SELECT upload_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS line FROM lines
)
SELECT upload_id, record_no, [
    if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(line || ',', '((?:[^",]|"[^"]*")*),', 1)
] AS fields
FROM numbered
