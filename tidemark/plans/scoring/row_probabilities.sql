-- Every batch row walks every tree from its root to a leaf.
-- uses: model_input_numbers, row_inputs
WITH RECURSIVE nodes AS (
    FROM model_nodes LEFT JOIN model_input_numbers USING (input_name)
), inputs AS MATERIALIZED (
    SELECT row_id, input_no, input_value FROM row_inputs
), walk (row_id, tree_no, node_no) AS (
    SELECT row_id, tree_no, node_no FROM batch_rows, nodes WHERE node_no = 1
    UNION ALL
    SELECT row_id, tree_no, 2 * node_no + (coalesce(input_value, 0) >= node_value)::INT
    FROM walk JOIN nodes USING (tree_no, node_no) LEFT JOIN inputs USING (row_id, input_no)
    WHERE input_name IS NOT NULL
)
SELECT row_id, 1 / (1 + exp(-sum(node_value))) AS p
FROM walk JOIN nodes USING (tree_no, node_no) WHERE input_name IS NULL GROUP BY row_id
