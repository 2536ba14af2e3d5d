SELECT city, sum(quantity * unit_price::DECIMAL(24, 2))::DECIMAL(38, 2) AS total_revenue
FROM shop_order_item
JOIN shop_product USING (product_id)
JOIN shop_order USING (order_id)
JOIN shop_customer USING (customer_id)
WHERE category = 'Electrónica' AND year(order_date AT TIME ZONE 'UTC') = 2024
GROUP BY city
ORDER BY total_revenue DESC, city
LIMIT 5
