-- One row per training row and feature, as text.
SELECT row_id, feature, text
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, customer_id, churn))::VARCHAR FROM subscribers)
UNPIVOT INCLUDE NULLS (text FOR feature IN (COLUMNS(* EXCLUDE (row_id))))
