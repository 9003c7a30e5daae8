-- uses: batch_cells
SELECT batch_id, feature, count(*) AS n_rows, count(*) FILTER (text IS NULL) AS n_null,
    count(*) FILTER (regexp_full_match(text, ' *')) AS n_blank, count(x) AS n_numbers,
    count(*) FILTER (x IS NULL AND NOT regexp_full_match(text, ' *')) AS n_unusable,
    avg(x) AS mean_value, stddev_pop(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM batch_cells WHERE kind = 'numeric' GROUP BY ALL
