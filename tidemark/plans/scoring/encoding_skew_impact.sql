-- uses: batch_cells, model_input_numbers, row_inputs
WITH RECURSIVE nodes AS (
    FROM model_nodes LEFT JOIN model_input_numbers USING (input_name)
), modes (mode_no, encoding_mode) AS (
    VALUES (1, 'training'), (2, 'batch'), (3, 'none')
), inputs AS MATERIALIZED (
    SELECT row_id, mode_no, input_no, input_value
    FROM row_inputs
    JOIN (SELECT batch_id, feature, min(text) AS first_text FROM batch_cells GROUP BY ALL)
        USING (batch_id, feature), modes
    WHERE kind = 'numeric' OR encoding_mode = 'training' OR (encoding_mode = 'batch' AND text <> first_text)
), walk (row_id, mode_no, tree_no, node_no) AS (
    SELECT row_id, mode_no, tree_no, node_no FROM batch_rows, modes, nodes WHERE node_no = 1
    UNION ALL
    SELECT row_id, mode_no, tree_no, 2 * node_no + (coalesce(input_value, 0) >= node_value)::INT
    FROM walk JOIN nodes USING (tree_no, node_no) LEFT JOIN inputs USING (row_id, mode_no, input_no)
    WHERE input_name IS NOT NULL
), scored AS (
    SELECT row_id, mode_no, 1 / (1 + exp(-sum(node_value))) AS p, (p > 0.5)::INT + (p > 0.7)::INT AS band
    FROM walk JOIN nodes USING (tree_no, node_no) WHERE input_name IS NULL GROUP BY row_id, mode_no
)
SELECT batch_id, encoding_mode, count(*) AS n_rows, avg(p) AS mean_p,
    count(*) FILTER (p > 0.7) AS high_risk, count(*) FILTER (band <> proper_band) AS band_changes
FROM scored JOIN modes USING (mode_no) JOIN batch_rows USING (row_id)
JOIN (SELECT row_id, band AS proper_band FROM scored WHERE mode_no = 1) USING (row_id)
GROUP BY ALL
