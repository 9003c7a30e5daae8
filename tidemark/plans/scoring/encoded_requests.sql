-- The requests whose body is an object without any categorical feature as a key.
-- uses: customer_features, request_bodies, request_values
SELECT request_id FROM request_bodies
WHERE body IS NOT NULL AND request_id NOT IN (
    SELECT request_id FROM request_values JOIN customer_features ON name = feature AND kind = 'categorical'
)
