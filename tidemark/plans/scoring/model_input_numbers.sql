-- The model's inputs, numbered in code-point order.
SELECT input_name, row_number() OVER (ORDER BY input_name) AS input_no
FROM model_nodes WHERE input_name IS NOT NULL GROUP BY input_name
