-- Each score in [0, 1] once; "yes" is null while the outcome is unknown.
SELECT DISTINCT *, probability AS p, probability > 0.5 AS flagged,
    CASE churn WHEN 'Yes' THEN true WHEN 'No' THEN false END AS yes
FROM score_log WHERE probability BETWEEN 0 AND 1
