SELECT order_id, total_amount,
       count(order_item_id) AS line_count,
       coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(38, 2) AS line_revenue,
       (total_amount - line_revenue)::DECIMAL(38, 2) AS difference
FROM shop_order LEFT JOIN shop_order_item USING (order_id)
GROUP BY order_id, total_amount
HAVING difference <> 0 OR line_count = 0
