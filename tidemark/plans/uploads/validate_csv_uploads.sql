-- uses: customer_features, upload_records
WITH files AS (
    SELECT upload_id, coalesce(fields, []) AS header,
        (SELECT list(feature) FROM customer_features) AS features
    FROM csv_uploads LEFT JOIN (FROM upload_records WHERE record_no = 0) USING (upload_id)
), shapes AS (
    SELECT upload_id, len(header) AS n_columns, count(fields) AS n_records,
        count(*) FILTER (len(fields) < len(header)) AS short_records,
        count(*) FILTER (len(fields) > len(header)) AS long_records,
        list_sort([f FOR f IN features IF NOT list_contains(header, f)]) AS missing_features,
        list_sort(list_distinct(
            [c FOR c IN header IF NOT list_contains(features || ['customer_id', 'churn'], c)]
        )) AS extra_columns
    FROM files LEFT JOIN (FROM upload_records WHERE record_no > 0) USING (upload_id) GROUP BY ALL
)
SELECT *, CASE
    WHEN n_records = 0 THEN 'EMPTY' WHEN long_records > 0 THEN 'MALFORMED'
    WHEN len(missing_features) > 0 THEN 'INCOMPLETE' ELSE 'OK' END AS verdict
FROM shapes
