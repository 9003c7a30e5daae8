-- uses: batch_numbers, training_numbers
WITH numbers AS (
    SELECT feature, x, 'reference' AS side FROM training_numbers
    UNION ALL
    SELECT feature, x, 'current' FROM batch_numbers
), ranges AS (
    SELECT feature, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM numbers GROUP BY feature HAVING count(DISTINCT side) = 2
), bins AS (
    SELECT feature, i::INT AS bin_no, lo + i * ((hi - lo) / 24) AS lower_edge,
        if(i = 23, hi, lo + (i + 1) * ((hi - lo) / 24)) AS upper_edge
    FROM ranges, range(24) steps (i)
)
SELECT bins.*, count(*) FILTER (side = 'reference') AS reference_count,
    count(*) FILTER (side = 'current') AS current_count
FROM bins LEFT JOIN numbers
    ON numbers.feature = bins.feature AND x >= lower_edge AND (x < upper_edge OR bin_no = 23)
GROUP BY ALL
