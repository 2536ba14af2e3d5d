SELECT order_id, customer_id, order_date, status, total_amount, received_at,
       count(*) OVER (PARTITION BY order_id) AS delivery_count
FROM staged_order
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, row_id DESC) = 1
