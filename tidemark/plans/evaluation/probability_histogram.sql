-- uses: valid_scores
WITH ranges AS (
    SELECT model_name, split_name, if(min(p) = max(p), 0.5, 0) AS pad,
        min(p) - pad AS lo, max(p) + pad AS hi
    FROM valid_scores GROUP BY model_name, split_name
), bins AS (
    SELECT model_name, split_name, i::INT AS bin_no, lo + i * ((hi - lo) / 15) AS lower_edge,
        if(i = 14, hi, lo + (i + 1) * ((hi - lo) / 15)) AS upper_edge
    FROM ranges, range(15) steps (i)
)
SELECT bins.*, count(*) FILTER (p >= lower_edge AND (p < upper_edge OR bin_no = 14)) AS n_scores
FROM bins JOIN valid_scores USING (model_name, split_name) GROUP BY ALL
