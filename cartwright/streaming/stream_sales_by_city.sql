WITH latest AS (
    SELECT city, total_amount
    FROM staged_order JOIN shop_customer USING (customer_id)
    WHERE order_id IS NOT NULL AND total_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT city, count(*) AS order_count, sum(total_amount)::DECIMAL(38, 2) AS total_sales
FROM latest
GROUP BY city
