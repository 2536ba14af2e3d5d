SELECT city, sum(total_amount)::DECIMAL(38, 2) AS total_sales
FROM shop_order JOIN shop_customer USING (customer_id)
WHERE year(order_date AT TIME ZONE 'UTC') = 2023
GROUP BY city
ORDER BY total_sales DESC, city
