SELECT (order_date AT TIME ZONE 'UTC')::DATE AS order_day,
       count(DISTINCT order_id) AS order_count,
       count(*) AS row_count,
       count(*) FILTER (
           (received_at AT TIME ZONE 'UTC')::DATE > (order_date AT TIME ZONE 'UTC')::DATE
       ) AS late_rows
FROM staged_order
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY order_day
