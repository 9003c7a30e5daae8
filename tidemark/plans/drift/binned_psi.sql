-- uses: batch_numbers, training_numbers
WITH training AS (
    SELECT feature, x, count(*) AS n FROM training_numbers GROUP BY ALL
), ranges AS (
    SELECT batch_id, feature, least(min(x), any_value(t.lo)) AS lo, greatest(max(x), any_value(t.hi)) AS hi
    FROM batch_numbers
    JOIN (SELECT feature, min(x) AS lo, max(x) AS hi FROM training GROUP BY ALL) t USING (feature)
    GROUP BY batch_id, feature
), grids AS (
    SELECT DISTINCT feature, lo, hi, [lo + i * ((hi - lo) / 10) FOR i IN range(10)] || [hi] AS edges
    FROM ranges
), train_bins AS (
    SELECT feature, lo, hi, len([e FOR e IN edges IF e <= x]) AS bin_no, sum(n)::BIGINT AS in_train
    FROM grids JOIN training USING (feature) GROUP BY ALL
), batch_bins AS (
    SELECT batch_id, feature, len([e FOR e IN edges IF e <= x]) AS bin_no, count(*) AS in_batch
    FROM batch_numbers JOIN ranges USING (batch_id, feature) JOIN grids USING (feature, lo, hi)
    GROUP BY ALL
), shares AS (
    SELECT batch_id, feature, bin_no::INT AS bin_no, edges[bin_no] AS lower_edge,
        coalesce(in_train, 0) AS train_count, coalesce(in_batch, 0) AS batch_count,
        coalesce(in_train / sum(in_train) OVER bins, 1e-10) AS t,
        coalesce(in_batch / sum(in_batch) OVER bins, 1e-10) AS b
    FROM ranges JOIN (SELECT *, unnest(range(1, 12)) AS bin_no FROM grids) USING (feature, lo, hi)
    LEFT JOIN train_bins USING (feature, lo, hi, bin_no)
    LEFT JOIN batch_bins USING (batch_id, feature, bin_no)
    WINDOW bins AS (PARTITION BY batch_id, feature)
)
SELECT * EXCLUDE (t, b), b * ln(b / t) AS psi_term,
    sum(b * ln(b / t)) OVER (PARTITION BY batch_id, feature) AS psi
FROM shares
