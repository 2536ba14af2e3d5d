SELECT name, sum(quantity)::BIGINT AS total_sold
FROM shop_order_item JOIN shop_product USING (product_id)
GROUP BY name
ORDER BY total_sold DESC, name
LIMIT 10
