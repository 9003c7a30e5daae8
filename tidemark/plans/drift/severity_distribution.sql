-- uses: feature_grades
SELECT feed, feature, kind, count(*) FILTER (level = 0) AS n_low,
    count(*) FILTER (level = 1) AS n_medium, count(*) FILTER (level = 2) AS n_high,
    avg(level) AS mean_level
FROM feature_grades GROUP BY ALL
