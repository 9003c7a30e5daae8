-- uses: model_input_numbers, request_values, encoded_requests
WITH extras AS (
    SELECT request_id, list(name ORDER BY name) AS names
    FROM request_values WHERE name NOT IN (SELECT input_name FROM model_input_numbers) GROUP BY ALL
)
SELECT request_id, list(coalesce(x, 0) ORDER BY input_no) AS inputs,
    coalesce(list(input_name ORDER BY input_no) FILTER (name IS NULL), []) AS missing_inputs,
    coalesce(list(input_name ORDER BY input_no) FILTER (name IS NOT NULL AND x IS NULL), [])
        AS null_inputs,
    coalesce(any_value(names), []) AS extra_keys
FROM (FROM encoded_requests, model_input_numbers)
LEFT JOIN (SELECT *, name AS input_name FROM request_values) USING (request_id, input_name)
LEFT JOIN extras USING (request_id)
GROUP BY request_id
