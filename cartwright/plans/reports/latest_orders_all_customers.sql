SELECT order_id, customer_id, order_date, status, total_amount,
       (row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id))::INTEGER
           AS position
FROM shop_order
QUALIFY position <= 20
