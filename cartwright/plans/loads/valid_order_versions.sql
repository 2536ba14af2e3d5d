-- The latest valid staged version of each order.
SELECT order_id, customer_id, order_date, status, total_amount
FROM staged_order
WHERE order_id IS NOT NULL
  AND order_date IS NOT NULL
  AND total_amount >= 0
  AND status IN ('CREATED', 'PAID', 'SHIPPED', 'COMPLETED', 'CANCELLED')
  AND customer_id IN (SELECT customer_id FROM shop_customer)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, row_id DESC) = 1
