SELECT date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS order_month,
       city,
       count(*) AS order_count,
       sum(total_amount)::DECIMAL(38, 2) AS total_sales
FROM shop_order JOIN shop_customer USING (customer_id)
GROUP BY ALL
