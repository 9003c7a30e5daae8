-- uses: complete_subscribers
SELECT * EXCLUDE (customer_id, churn) REPLACE (try_cast(total_charges AS DOUBLE) AS total_charges),
    (churn = 'Yes')::INT AS label
FROM complete_subscribers WHERE churn IN ('Yes', 'No')
