-- uses: upload_records, upload_cells
WITH header AS (
    SELECT upload_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
    FROM upload_records WHERE record_no = 0
)
SELECT upload_id, column_no, column_name, count(record_no) - count(text) AS n_null,
    CASE
        WHEN count(record_no) = 0 OR count(x) < count(text) THEN 'text'
        WHEN n_null = 0 AND NOT bool_or(regexp_matches(text, '[.eE]')) THEN 'integer'
        ELSE 'float' END AS inferred_type,
    inferred_type = 'text'
        AND column_name IN ('senior_citizen', 'tenure', 'monthly_charges', 'total_charges')
        AS type_conflict
FROM header LEFT JOIN (FROM upload_cells WHERE NOT too_long) USING (upload_id, column_no, column_name)
GROUP BY upload_id, column_no, column_name
