SELECT status, count(*) AS n
FROM shop_payment JOIN shop_order USING (order_id)
WHERE payment_status = 'APPROVED'
GROUP BY status
ORDER BY n DESC, status
