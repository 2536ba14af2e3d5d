SELECT count(*) AS count
FROM shop_order
WHERE order_date >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
  AND order_date < TIMESTAMPTZ '2024-01-01 00:00:00+00'
