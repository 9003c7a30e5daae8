-- uses: valid_scores
SELECT model_name, tenure,
    CASE WHEN p > 0.7 THEN 'HIGH' WHEN p > 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    count(*) AS n_scores, avg(p) AS mean_p, min(p) AS min_p, max(p) AS max_p,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, tenure) AS band_share
FROM valid_scores WHERE split_name = 'live' AND tenure IS NOT NULL
GROUP BY model_name, tenure, risk_level
