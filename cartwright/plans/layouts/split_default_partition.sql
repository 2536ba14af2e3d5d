SELECT coalesce(strftime(order_date, '%Y_%m'), 'default') AS partition_name,
       count(*) AS row_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       min(order_date) AS first_date,
       max(order_date) AS last_date,
       partition_name NOT IN ('2024_05', '2024_06', '2024_07', 'default') AS is_new
FROM dated_order_item
GROUP BY partition_name
