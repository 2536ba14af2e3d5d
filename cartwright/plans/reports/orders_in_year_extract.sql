SELECT count(*) AS count
FROM shop_order
WHERE year(order_date AT TIME ZONE 'UTC') = 2023
