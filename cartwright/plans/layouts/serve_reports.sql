WITH answers AS (
    SELECT 'orders_in_year' AS report, 1 AS position, count AS row_count FROM (${orders_in_year})
    UNION ALL BY NAME
    SELECT 'orders_on_day' AS report, 1 AS position, count AS row_count FROM (${orders_on_day})
    UNION ALL BY NAME
    SELECT 'top_cities_by_category' AS report, city, total_revenue AS amount,
           row_number() OVER (ORDER BY total_revenue DESC, city) AS position
    FROM (${top_cities_by_category})
    UNION ALL BY NAME
    SELECT 'sales_by_city' AS report, city, total_sales AS amount,
           row_number() OVER (ORDER BY total_sales DESC, city) AS position
    FROM (${sales_by_city})
    UNION ALL BY NAME
    SELECT 'latest_orders' AS report, *, total_amount AS amount,
           row_number() OVER (ORDER BY order_date DESC, order_id) AS position
    FROM (${latest_orders})
    UNION ALL BY NAME
    SELECT 'payments_by_order_status' AS report, status, n AS row_count,
           row_number() OVER (ORDER BY n DESC, status) AS position
    FROM (${payments_by_order_status})
)
SELECT report, position, city, order_id, customer_id, order_date, status,
       amount::DECIMAL(38, 2) AS amount, row_count
FROM answers
