WITH customers AS (
    SELECT 'customer' AS table_name, customer_id AS id, false AS bad FROM shop_customer
),
products AS (SELECT 'product', product_id AS id, price < 0 AS bad FROM shop_product),
stored_products AS (SELECT id FROM products WHERE NOT EXISTS (FROM products WHERE bad)),
checked_orders AS (
    SELECT 'orders', order_id AS id,
           total_amount < 0
               OR status NOT IN ('CREATED', 'PAID', 'SHIPPED', 'COMPLETED', 'CANCELLED')
               OR customer_id NOT IN (SELECT id FROM customers) AS bad
    FROM shop_order
),
stored_orders AS (SELECT id FROM checked_orders WHERE NOT EXISTS (FROM checked_orders WHERE bad)),
checked AS (
    FROM customers UNION ALL FROM products UNION ALL FROM checked_orders
    UNION ALL
    SELECT 'order_item', order_item_id,
           quantity < 1
               OR unit_price < 0
               OR order_id NOT IN (FROM stored_orders)
               OR product_id NOT IN (FROM stored_products)
    FROM shop_order_item
    UNION ALL
    SELECT 'payment', payment_id, order_id NOT IN (FROM stored_orders) FROM shop_payment
)
SELECT table_name,
       count(id) AS input_rows,
       count(*) FILTER (bad) AS bad_rows,
       if(bad_rows = 0, input_rows, 0) AS stored_rows,
       if(bad_rows = 0, min(id), NULL) AS min_key,
       if(bad_rows = 0, max(id), NULL) AS max_key
FROM unnest(['customer', 'product', 'orders', 'order_item', 'payment']) AS t(table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name
