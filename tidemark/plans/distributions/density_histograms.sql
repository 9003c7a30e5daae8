-- uses: batch_numbers
WITH ranges AS (
    SELECT batch_id, feature, count(*) AS n, if(min(x) = max(x), 0.5, 0) AS pad,
        min(x) - pad AS lo, (max(x) + pad - lo) / 10 AS width
    FROM batch_numbers GROUP BY batch_id, feature
), counts AS (
    SELECT batch_id, feature, list_max([i FOR i IN range(10) IF lo + i * width <= x]) AS bin_no,
        count(*) AS found
    FROM batch_numbers JOIN ranges USING (batch_id, feature) GROUP BY ALL
)
SELECT batch_id, feature, bin_no::INT AS bin_no, lo + bin_no * width AS lower_edge,
    coalesce(found, 0) AS n_values, n_values / (n * width) AS density
FROM (SELECT *, unnest(range(10)) AS bin_no FROM ranges)
LEFT JOIN counts USING (batch_id, feature, bin_no)
