-- uses: training_cells, complete_subscribers
WITH cells AS (FROM training_cells SEMI JOIN complete_subscribers USING (row_id))
SELECT feature, '' AS category, kind, count(*) AS n_samples,
    avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75
FROM cells WHERE kind = 'numeric' GROUP BY feature, kind
UNION ALL BY NAME
SELECT feature, text AS category, kind, (SELECT count(*) FROM complete_subscribers) AS n_samples,
    count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS proportion,
    count(*) OVER (PARTITION BY feature) AS n_unique
FROM cells WHERE kind = 'categorical' GROUP BY feature, kind, text
