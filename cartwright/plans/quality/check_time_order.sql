SELECT 'order_before_signup' AS finding,
       order_id AS record_id,
       epoch_us(order_date) - epoch_us(created_at) AS gap_micros
FROM shop_order JOIN shop_customer USING (customer_id)
WHERE order_date < created_at
UNION ALL
SELECT if(payment_date < order_date, 'payment_before_order', 'payment_late'),
       payment_id,
       epoch_us(payment_date) - epoch_us(order_date)
FROM shop_payment JOIN shop_order USING (order_id)
WHERE payment_date NOT BETWEEN order_date AND order_date + INTERVAL 3 HOUR
