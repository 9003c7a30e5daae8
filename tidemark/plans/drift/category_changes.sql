-- uses: batch_category_cells
SELECT batch_id, feature, category,
    CASE WHEN proportion IS NULL THEN 'NEW' WHEN n = 0 THEN 'MISSING' ELSE 'COMMON' END AS change_kind,
    n AS n_rows, share AS batch_share, coalesce(proportion, 0) AS train_share,
    CASE WHEN n > 0 THEN abs(share - proportion) END AS share_shift
FROM batch_category_cells cells WHERE cells.n_rows > 0
