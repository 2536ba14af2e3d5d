SELECT order_id, product_id, quantity, unit_price, order_date,
       ${partition_of_order_date} AS partition_name
FROM dated_order_item
WHERE order_date >= DATE '2024-07-15' AND order_date < DATE '2024-08-15'
