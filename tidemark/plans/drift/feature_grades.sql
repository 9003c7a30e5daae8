-- Status and level (0 to 2) of every feature of every delivered batch.
-- uses: customer_features, batch_numbers, batch_category_tests
WITH shifts AS (
    SELECT batch_id, feature, avg(x) AS new_mean, stddev_pop(x) AS new_std,
        new_mean - any_value(mean_value) AS mean_shift,
        if(any_value(std_value) > 0, abs(mean_shift) / any_value(std_value), 0) AS z
    FROM batch_numbers JOIN profile_numeric USING (feature) GROUP BY batch_id, feature
)
SELECT *,
    CASE
        WHEN NOT list_contains(header_columns, feature) THEN 'MISSING'
        WHEN kind = 'numeric' AND z IS NULL THEN 'NO_DATA'
        ELSE 'OK' END AS status,
    CASE
        WHEN status <> 'OK' THEN 2
        WHEN kind = 'numeric' THEN (z >= 1)::INT + (z >= 2.5)::INT
        ELSE greatest(share_level, psi_level, chi2_level) END AS level,
    ['LOW', 'MEDIUM', 'HIGH'][level + 1] AS severity
FROM (SELECT * FROM batch_files, customer_features)
LEFT JOIN shifts USING (batch_id, feature)
LEFT JOIN batch_category_tests USING (batch_id, feature)
