WITH pairs AS (
    SELECT date_trunc('month', dated_order.order_date)::DATE AS order_month,
           status,
           coalesce(quantity * unit_price::DECIMAL(24, 2), 0) AS earned,
           date_trunc('month', dated_order_item.order_date) IS DISTINCT FROM order_month AS missed
    FROM dated_order JOIN dated_order_item USING (order_id)
)
SELECT order_month, status,
       count(*) AS line_count,
       sum(earned)::DECIMAL(38, 2) AS revenue,
       count(*) FILTER (missed) AS missed_lines,
       coalesce(sum(earned) FILTER (missed), 0)::DECIMAL(38, 2) AS missed_revenue
FROM pairs
GROUP BY ALL
