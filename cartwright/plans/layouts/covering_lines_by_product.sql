SELECT product_id,
       count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units,
       sum(quantity * unit_price::DECIMAL(24, 2))::DECIMAL(38, 2) AS revenue
FROM shop_order_item
GROUP BY product_id
