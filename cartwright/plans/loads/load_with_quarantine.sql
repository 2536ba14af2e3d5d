WITH checked_orders AS (
    SELECT 'staged_order' AS table_name, row_id, received_at, order_id AS id,
           CASE
               WHEN list_count([order_id, customer_id, epoch_us(order_date), length(status)]) < 4
                   OR total_amount IS NULL THEN 'missing'
               WHEN total_amount < 0 THEN 'out_of_range'
               WHEN status NOT IN ('CREATED', 'PAID', 'SHIPPED', 'COMPLETED', 'CANCELLED')
                   THEN 'bad_status'
               WHEN customer_id NOT IN (SELECT customer_id FROM shop_customer) THEN 'orphan'
               WHEN order_id IN (SELECT order_id FROM shop_order) THEN 'duplicate_key'
           END AS fault
    FROM staged_order
),
known_orders AS (
    SELECT order_id FROM shop_order UNION SELECT id FROM checked_orders WHERE fault IS NULL
),
checked AS (
    FROM checked_orders
    UNION ALL
    SELECT 'staged_order_item', row_id, received_at, order_item_id,
           CASE
               WHEN list_count([order_item_id, order_id, product_id, quantity]) < 4
                   OR unit_price IS NULL THEN 'missing'
               WHEN quantity < 1 OR unit_price < 0 THEN 'out_of_range'
               WHEN order_id NOT IN (FROM known_orders)
                   OR product_id NOT IN (SELECT product_id FROM shop_product) THEN 'orphan'
               WHEN order_item_id IN (SELECT order_item_id FROM shop_order_item)
                   THEN 'duplicate_key'
           END
    FROM staged_order_item
    UNION ALL
    SELECT 'staged_payment', row_id, received_at, payment_id,
           CASE
               WHEN list_count([payment_id, order_id, epoch_us(payment_date)]) < 3
                   OR payment_method IS NULL OR payment_status IS NULL THEN 'missing'
               WHEN order_id NOT IN (FROM known_orders) THEN 'orphan'
               WHEN payment_id IN (SELECT payment_id FROM shop_payment) THEN 'duplicate_key'
           END
    FROM staged_payment
)
SELECT table_name, row_id,
       coalesce(fault, if(row_number() OVER arrival = 1, 'loaded', 'duplicate_key')) AS outcome
FROM checked
WINDOW arrival AS (PARTITION BY table_name, id, fault ORDER BY received_at, row_id)
