SELECT order_id, customer_id, order_date, status, total_amount
FROM shop_order
WHERE customer_id = 12345
ORDER BY order_date DESC, order_id
LIMIT 20
