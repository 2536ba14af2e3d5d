WITH flags AS (
    SELECT 'staged_order' AS table_name, row_id, batch_no,
           COLUMNS(* EXCLUDE (row_id, batch_no)) IS NULL
    FROM staged_order
    UNION ALL BY NAME
    SELECT 'staged_order_item' AS table_name, row_id, batch_no,
           COLUMNS(* EXCLUDE (row_id, batch_no)) IS NULL
    FROM staged_order_item
    UNION ALL BY NAME
    SELECT 'staged_payment' AS table_name, row_id, batch_no,
           COLUMNS(* EXCLUDE (row_id, batch_no)) IS NULL
    FROM staged_payment
)
SELECT table_name, row_id, column_name, batch_no
FROM flags UNPIVOT (is_null FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id, batch_no))))
WHERE is_null
