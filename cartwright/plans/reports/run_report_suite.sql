WITH listed (report, position, label, measure) AS (
    SELECT 'customers_by_email', row_number() OVER (ORDER BY name, email), name, NULL
    FROM (${customers_by_email})
    UNION ALL
    SELECT 'orders_in_year', 1, NULL, count FROM (${orders_in_year})
    UNION ALL
    SELECT 'top_cities_by_category', row_number() OVER (ORDER BY total_revenue DESC, city), *
    FROM (${top_cities_by_category})
    UNION ALL
    SELECT 'sales_by_city', row_number() OVER (ORDER BY total_sales DESC, city), *
    FROM (${sales_by_city})
    UNION ALL
    SELECT 'top_product_names', row_number() OVER (ORDER BY total_sold DESC, name), *
    FROM (${top_product_names})
    UNION ALL
    SELECT 'top_products', row_number() OVER (ORDER BY total_sold DESC, name), *
    FROM (${top_products})
    UNION ALL
    SELECT 'latest_orders', row_number() OVER (ORDER BY order_date DESC, order_id),
           order_id::VARCHAR, total_amount
    FROM (${latest_orders})
    UNION ALL
    SELECT 'search_products', row_number() OVER (ORDER BY product_id), product_id::VARCHAR, price
    FROM (${search_products})
    UNION ALL
    SELECT 'orders_on_day', 1, NULL, count FROM (${orders_on_day})
    UNION ALL
    SELECT 'payments_by_order_status', row_number() OVER (ORDER BY n DESC, status), *
    FROM (${payments_by_order_status})
    UNION ALL
    SELECT 'revenue_by_status',
           row_number() OVER (ORDER BY revenue DESC NULLS FIRST, status NULLS LAST), *
    FROM (${revenue_by_status})
    UNION ALL
    SELECT 'revenue_by_status_partitioned',
           row_number() OVER (ORDER BY revenue DESC NULLS FIRST, status NULLS LAST), *
    FROM (${revenue_by_status_partitioned})
    UNION ALL
    SELECT 'top_products_in_month',
           row_number() OVER (ORDER BY units DESC NULLS FIRST, product_id NULLS LAST),
           product_id::VARCHAR, units
    FROM (${top_products_in_month})
    UNION ALL
    SELECT 'top_products_in_month_partitioned',
           row_number() OVER (ORDER BY units DESC NULLS FIRST, product_id NULLS LAST),
           product_id::VARCHAR, units
    FROM (${top_products_in_month_partitioned})
)
SELECT report, position::BIGINT AS position, label, measure::DECIMAL(38, 2) AS measure
FROM listed
