SELECT count(*) AS count
FROM shop_order
WHERE order_date >= TIMESTAMPTZ '2023-11-15 00:00:00+00'
  AND order_date < TIMESTAMPTZ '2023-11-16 00:00:00+00'
