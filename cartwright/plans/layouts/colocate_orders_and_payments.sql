SELECT payment_status, status, count(*) AS payment_count, count(DISTINCT order_id) AS order_count
FROM shop_payment JOIN shop_order USING (order_id)
GROUP BY ALL
