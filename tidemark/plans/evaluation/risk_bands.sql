SELECT DISTINCT score_id,
    CASE WHEN p > 0.5 THEN 'Churn' WHEN p <= 0.5 THEN 'Stay' END AS churn_prediction,
    round(p, 4) AS churn_probability, round(1 - abs(p - 0.5), 4) AS model_confidence,
    ['LOW', 'MEDIUM', 'HIGH'][1 + (p > 0.5)::INT + (p > 0.7)::INT] AS risk_level,
    ['LOW', 'MEDIUM', 'HIGH'][1 + (round(p, 4) > 0.5)::INT + (round(p, 4) > 0.7)::INT]
        AS batch_risk_level,
    CASE risk_level
        WHEN 'HIGH' THEN 'URGENT - Immediate retention intervention required'
        WHEN 'MEDIUM' THEN 'Monitor closely - Prepare targeted retention offer'
        WHEN 'LOW' THEN 'Standard onboarding - Routine customer care' END AS recommended_action
FROM (SELECT score_id, if(probability BETWEEN 0 AND 1, probability, NULL) AS p FROM score_log)
