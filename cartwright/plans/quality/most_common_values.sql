WITH cells (table_name, column_name, value) AS (
    SELECT 'shop_customer', 'city', city FROM shop_customer
    UNION ALL SELECT 'shop_product', 'category', category FROM shop_product
    UNION ALL SELECT 'shop_order', 'customer_id', customer_id::VARCHAR FROM shop_order
    UNION ALL SELECT 'shop_order', 'status', status FROM shop_order
    UNION ALL SELECT 'shop_order_item', 'order_id', order_id::VARCHAR FROM shop_order_item
    UNION ALL SELECT 'shop_order_item', 'product_id', product_id::VARCHAR FROM shop_order_item
    UNION ALL SELECT 'shop_payment', 'payment_status', payment_status FROM shop_payment
    UNION ALL SELECT 'dated_order', 'status', status FROM dated_order
),
counted AS (
    SELECT table_name, column_name, value,
           count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
    FROM cells
    GROUP BY table_name, column_name, value
)
SELECT table_name, column_name, (row_number() OVER ranking)::INTEGER AS position,
       value, row_count, share
FROM counted
WHERE value IS NOT NULL
WINDOW ranking AS (PARTITION BY table_name, column_name ORDER BY row_count DESC, value)
QUALIFY position <= 100
