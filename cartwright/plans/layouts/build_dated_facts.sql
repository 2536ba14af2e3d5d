SELECT order_id, product_id, quantity,
       unit_price::DECIMAL(10, 2) AS unit_price,
       (order_date AT TIME ZONE 'UTC')::DATE AS order_date
FROM shop_order_item JOIN shop_order USING (order_id)
WHERE abs(shop_order_item.unit_price) < 100000000
