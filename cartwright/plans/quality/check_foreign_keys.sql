WITH wanted (table_name, row_id, column_name, missing_id) AS (
    SELECT 'staged_order', row_id, 'customer_id', customer_id FROM staged_order
    UNION ALL SELECT 'staged_order_item', row_id, 'product_id', product_id FROM staged_order_item
    UNION ALL SELECT 'staged_order_item', row_id, 'order_id', order_id FROM staged_order_item
    UNION ALL SELECT 'staged_payment', row_id, 'order_id', order_id FROM staged_payment
),
known (column_name, missing_id) AS (
    SELECT 'customer_id', customer_id FROM shop_customer
    UNION SELECT 'product_id', product_id FROM shop_product
    UNION SELECT 'order_id', order_id FROM shop_order
    UNION SELECT 'order_id', order_id FROM staged_order
)
SELECT table_name, row_id, column_name, missing_id
FROM wanted ANTI JOIN known USING (column_name, missing_id)
WHERE missing_id IS NOT NULL
