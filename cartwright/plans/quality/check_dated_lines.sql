WITH orders AS (SELECT order_id, count(*) AS dates FROM dated_order GROUP BY order_id),
lines AS (
    SELECT line.order_id, count(*) AS lines, count(*) - count(dated_order.order_id) AS strays
    FROM dated_order_item AS line
    LEFT JOIN dated_order
           ON dated_order.order_id = line.order_id AND dated_order.order_date = line.order_date
    WHERE line.order_id IS NOT NULL
    GROUP BY line.order_id
)
SELECT order_id,
       coalesce(dates, 0) AS order_dates,
       coalesce(lines, 0) AS line_count,
       coalesce(strays, 0) AS stray_lines
FROM orders FULL JOIN lines USING (order_id)
WHERE order_dates <> 1 OR stray_lines > 0
