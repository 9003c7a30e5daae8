-- uses: batch_cells
SELECT batch_id, feature, x FROM batch_cells WHERE x IS NOT NULL
