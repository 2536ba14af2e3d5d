WITH both_states AS (
    SELECT customer_id, order_date, total_amount, false AS is_after FROM shop_order
    UNION ALL
    SELECT customer_id, order_date, total_amount, true FROM (${upsert_orders})
)
SELECT year(order_date AT TIME ZONE 'UTC')::INTEGER AS order_year,
       city,
       count(*) FILTER (is_after) AS order_count,
       sum(if(is_after, total_amount, 0))::DECIMAL(38, 2) AS total_sales,
       sum(if(is_after, total_amount, -total_amount))::DECIMAL(38, 2) AS sales_change
FROM both_states JOIN shop_customer USING (customer_id)
GROUP BY ALL
