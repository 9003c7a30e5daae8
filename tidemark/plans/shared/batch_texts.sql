-- One row per batch row and feature, with the text as delivered.
SELECT row_id, batch_id, recorded_at, feature, text
FROM batch_rows UNPIVOT INCLUDE NULLS (
    text FOR feature IN (COLUMNS(* EXCLUDE (row_id, batch_id, recorded_at, customer_id, churn)))
)
