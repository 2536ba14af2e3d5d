SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price,
       CASE
           WHEN list_count([order_item_id, order_id, product_id, quantity]) < 4
               OR unit_price IS NULL THEN 'missing'
           WHEN quantity < 1 OR unit_price < 0 THEN 'out_of_range'
           WHEN product_id NOT IN (SELECT product_id FROM shop_product) THEN 'unknown_product'
           ELSE 'accepted'
       END AS outcome
FROM staged_order_item
