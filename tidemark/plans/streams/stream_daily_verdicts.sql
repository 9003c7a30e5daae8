-- Each feed's day is graded twice: first without its late rows, and finally with them.
-- uses: batch_cells
WITH cells AS (
    SELECT feed, make_timestamp(epoch_us(recorded_at))::DATE AS event_day, is_final, kind, feature, text, x
    FROM batch_cells JOIN batch_files USING (batch_id), (VALUES (false), (true)) AS gradings(is_final)
    WHERE recorded_at IS NOT NULL AND (is_final OR make_timestamp(epoch_us(arrived_at)) < event_day + INTERVAL 2 DAY)
), categories AS (
    SELECT feed, event_day, is_final, feature, category, sum(seen) AS n,
        sum(sum(seen)) OVER (PARTITION BY feed, event_day, is_final, feature) AS size
    FROM (
        SELECT feed, event_day, is_final, feature, text AS category, 1 AS seen FROM cells WHERE kind = 'categorical'
        UNION ALL
        SELECT days.*, feature, category, 0
        FROM (SELECT DISTINCT feed, event_day, is_final FROM cells) AS days, profile_categories
    ) GROUP BY feed, event_day, is_final, feature, category
), measured AS (
    SELECT feed, event_day, is_final, size, bool_or(proportion IS NULL) AS has_new,
        (count(proportion) - 1) / 2 AS half_degrees,
        coalesce(max(abs(n / size - proportion)) FILTER (n > 0), 0) AS shift,
        sum((n / size + 1e-10) * ln((n / size + 1e-10) / (coalesce(proportion, 0) + 1e-10)))
            FILTER (category IS NOT NULL) AS psi,
        sum(pow(n - proportion * size, 2) / (proportion * size)) AS chi2
    FROM categories LEFT JOIN profile_categories USING (feature, category)
    GROUP BY feed, event_day, is_final, feature, size
), tested AS (
    SELECT *, CASE WHEN shift < 0.1 OR half_degrees = 0 THEN 1 WHEN chi2 > 150 THEN 0 ELSE 1 - list_sum([
        exp((half_degrees + i) * ln(chi2 / 2) - chi2 / 2 - lgamma(half_degrees + i + 1)) FOR i IN range(200)
    ]) END AS p
    FROM measured
), shifted AS (
    SELECT feed, event_day, is_final, count(*) AS size,
        abs(avg(x) - mean_value) * if(std_value > 0, 1 / std_value, 0) AS z
    FROM cells JOIN profile_numeric USING (feature) GROUP BY feed, event_day, is_final, feature, mean_value, std_value
), levels AS (
    SELECT feed, event_day, is_final, size, coalesce((z >= 1)::INT + (z >= 2.5)::INT, 2) AS level FROM shifted
    UNION ALL
    SELECT feed, event_day, is_final, size, CASE
        WHEN has_new OR shift >= 0.35 OR psi >= 0.25 OR p < 0.01 THEN 2
        WHEN shift >= 0.2 OR psi >= 0.1 OR p < 0.05 THEN 1 ELSE 0 END
    FROM tested
)
SELECT feed, event_day, max(size)::BIGINT AS n_rows,
    (max(size) - coalesce(max(size) FILTER (NOT is_final), 0))::BIGINT AS n_late,
    ['OK', 'WARNING', 'CRITICAL'][max(level) FILTER (NOT is_final) + 1] AS first_status,
    ['OK', 'WARNING', 'CRITICAL'][max(level) FILTER (is_final) + 1] AS final_status,
    count(*) FILTER (is_final AND level = 2) AS high_count,
    count(*) FILTER (is_final AND level = 1) AS medium_count
FROM levels GROUP BY feed, event_day
