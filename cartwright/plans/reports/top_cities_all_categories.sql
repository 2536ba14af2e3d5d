WITH totals AS (
    SELECT category,
           year(order_date AT TIME ZONE 'UTC')::INTEGER AS order_year,
           city,
           sum(quantity * unit_price::DECIMAL(24, 2))::DECIMAL(38, 2) AS total_revenue
    FROM shop_order_item
    JOIN shop_product USING (product_id)
    JOIN shop_order USING (order_id)
    JOIN shop_customer USING (customer_id)
    GROUP BY ALL
)
SELECT category, order_year, (row_number() OVER ranking)::INTEGER AS position, city, total_revenue
FROM totals
WINDOW ranking AS (PARTITION BY category, order_year ORDER BY total_revenue DESC, city)
QUALIFY position <= 5
