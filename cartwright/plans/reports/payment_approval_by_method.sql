WITH grouped AS (
    SELECT date_trunc('month', payment_date AT TIME ZONE 'UTC')::DATE AS payment_month,
           payment_method,
           count(*) AS payment_count,
           count(*) FILTER (payment_status = 'APPROVED') AS approved_count,
           list_sort(
               list(epoch_us(payment_date) - epoch_us(order_date))
                   FILTER (payment_status = 'APPROVED')
           ) AS delays
    FROM shop_payment JOIN shop_order USING (order_id)
    GROUP BY 1, 2
)
SELECT payment_month, payment_method, payment_count, approved_count,
       approved_count / payment_count AS approval_rate,
       delays[(approved_count + 1) // 2] AS median_delay_micros,
       delays[(95 * approved_count + 99) // 100] AS p95_delay_micros
FROM grouped
