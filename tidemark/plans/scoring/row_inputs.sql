-- The model inputs that each batch row sets; all others are 0.
-- uses: batch_cells, model_input_numbers
SELECT row_id, batch_id, feature, kind, text, input_no, if(kind = 'numeric', x, 1) AS input_value
FROM batch_cells
JOIN model_input_numbers ON input_name = if(kind = 'numeric', feature, feature || '_' || text)
