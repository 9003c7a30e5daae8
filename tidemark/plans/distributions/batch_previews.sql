-- uses: batch_cells, training_cells
WITH own AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id, feature ORDER BY row_id) AS preview_no
    FROM batch_cells WHERE kind = 'numeric'
), training AS (
    SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY row_id) AS preview_no
    FROM training_cells
)
SELECT batch_id, preview_no::INT AS preview_no, feature, row_id, text AS current_text,
    training.x AS reference_value
FROM own LEFT JOIN training USING (feature, preview_no) WHERE preview_no <= 8
