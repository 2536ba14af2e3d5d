WITH lines AS (
    SELECT year(order_date AT TIME ZONE 'UTC')::INTEGER AS order_year,
           city, category, order_id, quantity, unit_price
    FROM shop_order_item
    JOIN shop_product USING (product_id)
    JOIN shop_order USING (order_id)
    JOIN shop_customer USING (customer_id)
)
SELECT order_year, city, category,
       count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units,
       sum(quantity * unit_price::DECIMAL(24, 2))::DECIMAL(38, 2) AS revenue
FROM lines
GROUP BY CUBE (order_year, city, category)
HAVING count(*) > 0
