-- uses: row_probabilities
SELECT row_id, batch_id, customer_id, (p > 0.5)::INT AS predicted_churn,
    round(p, 4) AS churn_probability,
    CASE WHEN churn_probability > 0.7 THEN 'HIGH' WHEN churn_probability > 0.5 THEN 'MEDIUM' ELSE 'LOW' END
        AS risk_level,
    CASE risk_level
        WHEN 'HIGH' THEN 'URGENT - Offer retention incentive (discount/upgrade)'
        WHEN 'MEDIUM' THEN 'Monitor closely - prepare retention offer'
        ELSE 'Low risk - standard service' END AS recommendation
FROM batch_rows JOIN row_probabilities USING (row_id)
