SELECT count(*) AS count
FROM shop_order
WHERE (order_date AT TIME ZONE 'UTC')::DATE = DATE '2023-11-15'
