WITH counted AS (
    SELECT order_id, status, total_amount,
           count(payment_id) AS payment_count,
           count(*) FILTER (payment_status = 'APPROVED') AS approved_count
    FROM shop_order LEFT JOIN shop_payment USING (order_id)
    GROUP BY ALL
)
SELECT order_id,
       CASE
           WHEN approved_count >= 2 THEN 'charged_twice'
           WHEN approved_count = 1 AND status = 'CANCELLED' THEN 'cancelled_but_charged'
           WHEN approved_count = 0 AND status IN ('PAID', 'SHIPPED', 'COMPLETED') THEN 'unpaid'
       END AS finding,
       status, total_amount, payment_count, approved_count
FROM counted
WHERE finding IS NOT NULL
