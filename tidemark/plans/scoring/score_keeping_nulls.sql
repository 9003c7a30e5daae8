-- A missing number is infinite here, which is below no threshold.
-- uses: batch_cells
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT row_id, batch_id, if(kind = 'numeric', feature, feature || '_' || text) AS input_name, CASE
        WHEN kind = 'categorical' THEN 1
        WHEN NOT list_contains(header_columns, feature) THEN 0
        ELSE coalesce(x, 'inf'::DOUBLE) END AS input_value
    FROM batch_cells LEFT JOIN batch_files USING (batch_id)
), walk (row_id, tree_no, node_no) AS (
    SELECT row_id, tree_no, node_no FROM batch_rows, model_nodes WHERE node_no = 1
    UNION ALL
    SELECT row_id, tree_no, 2 * node_no + (coalesce(input_value, 0) >= node_value)::INT
    FROM walk JOIN model_nodes USING (tree_no, node_no) LEFT JOIN inputs USING (row_id, input_name)
    WHERE input_name IS NOT NULL
), scores AS (
    SELECT row_id, 1 / (1 + exp(-sum(node_value))) AS p
    FROM walk JOIN model_nodes USING (tree_no, node_no) WHERE input_name IS NULL GROUP BY row_id
)
SELECT row_id, batch_id, (count(*) FILTER (isinf(input_value)))::INT AS n_missing, p AS churn_probability,
    if(p > 0.5, 'Churn', 'Stay') AS churn_prediction,
    CASE WHEN p > 0.7 THEN 'HIGH' WHEN p > 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM inputs JOIN scores USING (row_id) GROUP BY row_id, batch_id, p
