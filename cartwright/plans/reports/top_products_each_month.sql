WITH monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           product_id,
           sum(quantity)::BIGINT AS units
    FROM dated_order_item
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.order_month,
       (row_number() OVER ranking)::INTEGER AS position,
       m.product_id,
       m.units,
       earlier.units AS previous_units
FROM monthly AS m
LEFT JOIN monthly AS earlier
       ON earlier.product_id IS NOT DISTINCT FROM m.product_id
      AND earlier.order_month = m.order_month - INTERVAL 1 MONTH
WINDOW ranking AS (
    PARTITION BY m.order_month ORDER BY m.units DESC NULLS FIRST, m.product_id NULLS LAST
)
QUALIFY position <= 10
