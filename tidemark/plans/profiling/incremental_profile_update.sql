-- uses: training_cells, complete_subscribers
WITH cells AS (
    FROM training_cells SEMI JOIN complete_subscribers USING (row_id)
), sizes AS (
    SELECT sum(n_rows) AS n_former, (n_former + (SELECT count(*) FROM complete_subscribers))::BIGINT AS n
    FROM profile_categories WHERE feature = 'gender'
), added AS (
    SELECT feature, sum(x) AS s1, sum(x * x) AS s2, min(x) AS lo, max(x) AS hi FROM cells GROUP BY ALL
), pooled AS (
    SELECT feature, n, least(min_value, lo) AS lo, greatest(max_value, hi) AS hi,
        n_former * mean_value + coalesce(s1, 0) AS total,
        (n_former - 1) * std_value ** 2 + n_former * mean_value ** 2 + coalesce(s2, 0) AS squares
    FROM profile_numeric LEFT JOIN added USING (feature), sizes
), counts AS (
    SELECT feature, category, n_rows FROM profile_categories
    UNION ALL
    SELECT feature, text, 1 FROM cells WHERE kind = 'categorical'
)
SELECT feature, '' AS category, 'numeric' AS kind, n AS n_samples, total / n AS mean_value,
    sqrt(greatest(squares - total * total / n, 0) / (n - 1)) AS std_value, lo AS min_value, hi AS max_value
FROM pooled
UNION ALL BY NAME
SELECT feature, category, 'categorical' AS kind, n AS n_samples,
    sum(counts.n_rows)::BIGINT AS n_rows, sum(counts.n_rows) / n AS proportion
FROM counts, sizes GROUP BY feature, category, n
