WITH dated AS (
    SELECT (order_date AT TIME ZONE 'UTC')::DATE AS order_day, total_amount FROM shop_order
),
calendar AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE
               AS order_day
    FROM dated
)
SELECT order_day,
       count(total_amount) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(38, 2) AS total_sales,
       (sum(count(total_amount)) OVER (PARTITION BY year(order_day) ORDER BY order_day))::BIGINT
           AS year_to_date
FROM calendar LEFT JOIN dated USING (order_day)
GROUP BY order_day
