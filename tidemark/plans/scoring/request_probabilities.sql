-- uses: customer_features, request_bodies, request_values
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT request_id, input_name, arg_max(x, priority) AS x
    FROM (
        SELECT request_id, name AS input_name, x, 0 AS priority FROM request_values
        UNION ALL
        SELECT request_id, name || '_' || text, 1, 1
        FROM request_values JOIN customer_features ON name = feature AND kind = 'categorical' AND is_text
    ) GROUP BY ALL
), walk (request_id, tree_no, node_no) AS (
    SELECT request_id, tree_no, node_no FROM request_bodies, model_nodes
    WHERE body IS NOT NULL AND node_no = 1
    UNION ALL
    SELECT request_id, tree_no, 2 * node_no + (coalesce(x, 0) >= node_value)::INT
    FROM walk JOIN model_nodes USING (tree_no, node_no) LEFT JOIN inputs USING (request_id, input_name)
    WHERE input_name IS NOT NULL
)
SELECT request_id, requested_at, 1 / (1 + exp(-sum(node_value) FILTER (input_name IS NULL))) AS p
FROM request_bodies LEFT JOIN (walk JOIN model_nodes USING (tree_no, node_no)) USING (request_id)
GROUP BY ALL
