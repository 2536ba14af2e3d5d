WITH stored AS (
    SELECT 'dated_order' AS table_name, order_id, order_date FROM dated_order
    UNION ALL
    SELECT 'dated_order_item', order_id, order_date FROM dated_order_item
),
routed AS (SELECT *, ${partition_of_order_date} AS partition_name, true AS present FROM stored),
partitions AS (
    SELECT table_name, unnest(['2024_05', '2024_06', '2024_07', 'default']) AS partition_name
    FROM unnest(['dated_order', 'dated_order_item']) AS t(table_name)
)
SELECT table_name, partition_name,
       count(present) AS row_count,
       count(present) - count(order_date) AS null_dates,
       count(DISTINCT order_id) AS distinct_orders,
       min(order_date) AS first_date,
       max(order_date) AS last_date
FROM partitions LEFT JOIN routed USING (table_name, partition_name)
GROUP BY ALL
