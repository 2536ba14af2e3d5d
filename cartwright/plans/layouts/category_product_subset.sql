SELECT order_id,
       count(*) AS line_count,
       sum(quantity * unit_price::DECIMAL(24, 2))::DECIMAL(38, 2) AS revenue
FROM shop_order_item JOIN shop_product USING (product_id)
WHERE category = 'Electrónica'
GROUP BY order_id
