-- One row per data record and header field, with its text and number unless the record is too long.
-- uses: upload_records
WITH header AS (
    SELECT upload_id, len(fields) AS width, generate_subscripts(fields, 1) AS column_no,
        unnest(fields) AS column_name, fields AS names
    FROM upload_records WHERE record_no = 0
)
SELECT upload_id, record_no, column_no, column_name, len(fields) > width AS too_long,
    list_position(names, column_name) = column_no AS is_first,
    CASE WHEN NOT too_long
        AND fields[column_no] NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
        THEN fields[column_no] END AS text,
    CASE WHEN isfinite(try_cast(text AS DOUBLE))
        AND regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(text AS DOUBLE) END AS x
FROM upload_records JOIN header USING (upload_id) WHERE record_no > 0
