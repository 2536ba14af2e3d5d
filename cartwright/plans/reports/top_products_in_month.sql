SELECT product_id, sum(quantity)::BIGINT AS units
FROM dated_order_item
WHERE strftime(order_date, '%Y-%m') = '2024-06'
GROUP BY product_id
ORDER BY units DESC NULLS FIRST, product_id NULLS LAST
LIMIT 10
