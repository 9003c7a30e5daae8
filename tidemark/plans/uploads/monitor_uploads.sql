-- uses: customer_features, upload_cells, validate_csv_uploads
WITH cells AS (
    SELECT upload_id, column_name AS feature, text AS category, x FROM upload_cells WHERE is_first
), readable AS (
    FROM validate_csv_uploads WHERE n_columns > 0 AND long_records = 0
), shifts AS (
    SELECT upload_id, feature, abs(avg(x) - mean_value) * if(std_value > 0, 1 / std_value, 0) AS z
    FROM cells JOIN profile_numeric USING (feature) GROUP BY upload_id, feature, mean_value, std_value
), shares AS (
    SELECT upload_id, feature, n_records, proportion, coalesce(found, 0) AS n,
        n / greatest(n_records, 1) AS share
    FROM (FROM readable, profile_categories)
    LEFT JOIN (SELECT upload_id, feature, category, count(*) AS found FROM cells GROUP BY ALL)
        USING (upload_id, feature, category)
), tests AS (
    SELECT upload_id, feature, sum(n) < any_value(n_records) AS has_new, (count(*) - 1) / 2 AS a,
        coalesce(max(abs(share - proportion)) FILTER (n > 0), 0) AS shift,
        sum((share + 1e-10) * ln((share + 1e-10) / (proportion + 1e-10))) AS psi,
        sum(pow(n - proportion * n_records, 2) / (proportion * n_records)) / 2 AS half
    FROM shares GROUP BY upload_id, feature
), levels AS (
    SELECT upload_id, n_records,
        CASE WHEN shift < 0.1 THEN 1 WHEN half > 75 THEN 0
            ELSE 1 - list_sum([exp((a + i) * ln(half) - half - lgamma(a + i + 1)) FOR i IN range(200)])
        END AS p,
        CASE
            WHEN list_contains(missing_features, feature) THEN 2
            WHEN kind = 'numeric' THEN coalesce((z >= 1)::INT + (z >= 2.5)::INT, 2)
            WHEN has_new OR shift >= 0.35 OR psi >= 0.25 OR p < 0.01 THEN 2
            WHEN shift >= 0.2 OR psi >= 0.1 OR p < 0.05 THEN 1
            ELSE 0 END AS level
    FROM (FROM readable, customer_features)
    LEFT JOIN shifts USING (upload_id, feature) LEFT JOIN tests USING (upload_id, feature)
), runs AS (
    SELECT upload_id, n_records AS samples, max(level) AS worst,
        count(*) FILTER (level = 2) AS high_count, count(*) FILTER (level = 1) AS medium_count
    FROM levels GROUP BY ALL
)
SELECT upload_id,
    'ui_' || split_part(file_name, '.', 1) || strftime(make_timestamp(epoch_us(uploaded_at)), '_%H%M%S')
        AS run_name,
    coalesce(['OK', 'WARNING', 'CRITICAL'][worst + 1], 'FAILED') AS overall_status,
    samples, high_count, medium_count, ['NONE', 'WARNING', 'CRITICAL'][worst + 1] AS alert_level
FROM csv_uploads LEFT JOIN runs USING (upload_id)
