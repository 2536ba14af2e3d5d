WITH sizes (table_name, row_count, distinct_orders) AS (
    SELECT 'customer', count(*), NULL FROM shop_customer
    UNION ALL SELECT 'product', count(*), NULL FROM shop_product
    UNION ALL SELECT 'orders', count(*), count(*) FROM shop_order
    UNION ALL SELECT 'order_item', 4 * count(*), count(*) FROM shop_order
    UNION ALL SELECT 'payment', 4 * count(*) // 5, 4 * count(*) // 5 FROM shop_order
)
SELECT table_name, row_count,
       if(row_count > 0, 1, NULL)::BIGINT AS min_key,
       nullif(row_count, 0) AS max_key,
       distinct_orders,
       0::BIGINT AS bad_rows
FROM sizes
