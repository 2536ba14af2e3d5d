SELECT placed.order_id, order_date,
       count(DISTINCT payment_id) AS approved_count,
       min(payment_date) AS first_paid_at
FROM (SELECT DISTINCT order_id, order_date FROM staged_order) AS placed
LEFT JOIN staged_payment AS paid
       ON paid.order_id = placed.order_id
      AND payment_id IS NOT NULL
      AND payment_status = 'APPROVED'
      AND payment_date BETWEEN order_date AND order_date + INTERVAL 3 HOUR
WHERE placed.order_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
