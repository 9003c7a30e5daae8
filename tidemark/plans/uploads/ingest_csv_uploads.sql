-- uses: upload_cells
WITH records AS (
    SELECT upload_id, record_no, if(too_long, 'QUARANTINED', 'LOADED') AS status,
        map_from_entries(list((column_name, text))) AS t, map_from_entries(list((column_name, x))) AS n
    FROM upload_cells WHERE is_first GROUP BY ALL
)
SELECT upload_id, record_no, status, t['customer_id'] AS customer_id, t['gender'] AS gender,
    n['senior_citizen'] AS senior_citizen, t['partner'] AS partner, t['dependents'] AS dependents,
    n['tenure'] AS tenure, t['phone_service'] AS phone_service, t['multiple_lines'] AS multiple_lines,
    t['internet_service'] AS internet_service, t['online_security'] AS online_security,
    t['online_backup'] AS online_backup, t['device_protection'] AS device_protection,
    t['tech_support'] AS tech_support, t['streaming_tv'] AS streaming_tv,
    t['streaming_movies'] AS streaming_movies, t['contract'] AS contract,
    t['paperless_billing'] AS paperless_billing, t['payment_method'] AS payment_method,
    n['monthly_charges'] AS monthly_charges, n['total_charges'] AS total_charges, t['churn'] AS churn
FROM records
