-- Each batch is merged with all training values, and the area between both steps is added up.
-- uses: batch_numbers, training_numbers
WITH points AS (
    SELECT batch_id, feature, x, 1 AS own, 0 AS other FROM batch_numbers
    UNION ALL
    SELECT batch_id, feature, x, 0, n
    FROM (SELECT DISTINCT batch_id, feature FROM batch_numbers)
    JOIN (SELECT feature, x, count(*) AS n FROM training_numbers GROUP BY ALL) USING (feature)
), steps AS (
    SELECT *, lead(x) OVER (pair ORDER BY x, own) - x AS width,
        sum(own) OVER (pair ORDER BY x, own) / sum(own) OVER pair AS f,
        sum(other) OVER (pair ORDER BY x, own) / sum(other) OVER pair AS g
    FROM points WINDOW pair AS (PARTITION BY batch_id, feature)
)
SELECT batch_id, feature, sum(own)::BIGINT AS n_batch, sum(other)::BIGINT AS n_reference,
    sum(abs(f - g) * width) AS wasserstein,
    CASE WHEN wasserstein > 0.5 THEN 'HIGH' WHEN wasserstein > 0.2 THEN 'MED' ELSE 'LOW' END AS grade
FROM steps GROUP BY batch_id, feature HAVING sum(other) > 0
