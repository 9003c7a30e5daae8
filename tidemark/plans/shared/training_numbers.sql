-- uses: training_cells
SELECT feature, x FROM training_cells WHERE x IS NOT NULL
