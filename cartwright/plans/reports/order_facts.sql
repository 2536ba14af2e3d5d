WITH lines AS (
    SELECT order_id,
           count(*) AS line_count,
           sum(quantity) AS units,
           sum(quantity * unit_price::DECIMAL(24, 2)) AS line_revenue,
           count(DISTINCT category) AS category_count
    FROM shop_order_item LEFT JOIN shop_product USING (product_id)
    GROUP BY order_id
),
payments AS (
    SELECT order_id,
           count(*) AS payment_count,
           count(*) FILTER (payment_status = 'APPROVED') AS approved_count,
           first(payment_status ORDER BY payment_date DESC, payment_id DESC) AS last_payment_status
    FROM shop_payment
    GROUP BY order_id
)
SELECT order_id, customer_id, order_date, status, total_amount, city,
       coalesce(line_count, 0) AS line_count,
       coalesce(units, 0)::BIGINT AS units,
       coalesce(line_revenue, 0)::DECIMAL(38, 2) AS line_revenue,
       coalesce(category_count, 0) AS category_count,
       coalesce(payment_count, 0) AS payment_count,
       coalesce(approved_count, 0) AS approved_count,
       last_payment_status
FROM shop_order
LEFT JOIN shop_customer USING (customer_id)
LEFT JOIN lines USING (order_id)
LEFT JOIN payments USING (order_id)
