SELECT customer_id,
       count(*) AS order_count,
       first(order_id ORDER BY order_date DESC, order_id) AS newest_order_id,
       max(order_date) AS newest_date,
       last(order_id ORDER BY order_date DESC, order_id) AS oldest_order_id,
       min(order_date) AS oldest_date
FROM shop_order
GROUP BY customer_id
