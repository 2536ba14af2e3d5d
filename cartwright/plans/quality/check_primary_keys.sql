WITH keys (table_name, key_id, key_date, is_stored) AS (
    SELECT 'dated_order', order_id, order_date, true FROM dated_order
    UNION ALL
    SELECT 'dated_order', order_id, (order_date AT TIME ZONE 'UTC')::DATE, false FROM staged_order
    UNION ALL SELECT 'orders', order_id, NULL, true FROM shop_order
    UNION ALL SELECT 'orders', order_id, NULL, false FROM staged_order
    UNION ALL SELECT 'order_item', order_item_id, NULL, true FROM shop_order_item
    UNION ALL SELECT 'order_item', order_item_id, NULL, false FROM staged_order_item
    UNION ALL SELECT 'payment', payment_id, NULL, true FROM shop_payment
    UNION ALL SELECT 'payment', payment_id, NULL, false FROM staged_payment
)
SELECT table_name, key_id, key_date,
       count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (NOT is_stored) AS staged_rows
FROM keys
GROUP BY table_name, key_id, key_date
HAVING count(*) > 1 OR key_id IS NULL OR (table_name = 'dated_order' AND key_date IS NULL)
