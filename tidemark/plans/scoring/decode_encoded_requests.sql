-- uses: request_values, encoded_requests
WITH gathered AS (
    SELECT request_id, coalesce(list(name) FILTER (x = 1), []) AS ones,
        coalesce(max(x) FILTER (name = 'senior_citizen'), 0) AS senior,
        coalesce(max(x) FILTER (name = 'tenure'), 0) AS months,
        coalesce(max(x) FILTER (name = 'monthly_charges'), 0) AS monthly_charges,
        coalesce(max(x) FILTER (name = 'total_charges'), 0) AS total_charges
    FROM encoded_requests LEFT JOIN request_values USING (request_id) GROUP BY ALL
)
SELECT request_id,
    if('gender_Male' IN ones, 'Male', 'Female') AS gender,
    trunc(senior)::BIGINT AS senior_citizen,
    if('partner_Yes' IN ones, 'Yes', 'No') AS partner,
    if('dependents_Yes' IN ones, 'Yes', 'No') AS dependents,
    trunc(months)::BIGINT AS tenure,
    if('phone_service_Yes' IN ones, 'Yes', 'No') AS phone_service,
    if('multiple_lines_Yes' IN ones, 'Yes', 'No') AS multiple_lines,
    CASE
        WHEN 'internet_service_Fiber optic' IN ones THEN 'Fiber optic'
        WHEN 'internet_service_No' IN ones THEN 'No' ELSE 'DSL' END AS internet_service,
    if('online_security_Yes' IN ones, 'Yes', 'No') AS online_security,
    if('online_backup_Yes' IN ones, 'Yes', 'No') AS online_backup,
    if('device_protection_Yes' IN ones, 'Yes', 'No') AS device_protection,
    if('tech_support_Yes' IN ones, 'Yes', 'No') AS tech_support,
    if('streaming_tv_Yes' IN ones, 'Yes', 'No') AS streaming_tv,
    if('streaming_movies_Yes' IN ones, 'Yes', 'No') AS streaming_movies,
    CASE
        WHEN 'contract_Two year' IN ones THEN 'Two year'
        WHEN 'contract_One year' IN ones THEN 'One year' ELSE 'Month-to-month' END AS contract,
    if('paperless_billing_Yes' IN ones, 'Yes', 'No') AS paperless_billing,
    CASE
        WHEN 'payment_method_Credit card (automatic)' IN ones THEN 'Credit card (automatic)'
        WHEN 'payment_method_Electronic check' IN ones THEN 'Electronic check'
        WHEN 'payment_method_Mailed check' IN ones THEN 'Mailed check'
        ELSE 'Bank transfer (automatic)' END AS payment_method,
    monthly_charges, total_charges
FROM gathered
