SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY sum(quantity) DESC, product_id))::INTEGER
           AS position,
       product_id,
       sum(quantity)::BIGINT AS units_estimate
FROM shop_order_item JOIN shop_product USING (product_id)
WHERE quantity > 0
GROUP BY category, product_id
QUALIFY position <= 10
