SELECT status, sum(quantity * unit_price::DECIMAL(24, 2))::DECIMAL(38, 2) AS revenue
FROM dated_order JOIN dated_order_item USING (order_id)
WHERE strftime(dated_order.order_date, '%Y-%m') = '2024-06'
GROUP BY status
ORDER BY revenue DESC NULLS FIRST, status NULLS LAST
