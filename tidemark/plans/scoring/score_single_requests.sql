-- uses: request_probabilities
SELECT request_id, if(p IS NULL, 'REJECTED', 'SCORED') AS status,
    CASE WHEN p > 0.5 THEN 'Yes' WHEN p <= 0.5 THEN 'No' END AS churn_label,
    round(p, 4) AS churn_probability,
    CASE WHEN p > 0.7 THEN 'HIGH' WHEN p > 0.5 THEN 'MEDIUM' WHEN p <= 0.5 THEN 'LOW' END AS risk_level,
    round(1 - abs(p - 0.5), 4) AS model_confidence
FROM request_probabilities
