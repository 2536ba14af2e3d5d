WITH offered AS (
    SELECT order_id, order_date, total_amount, NULL AS received_at, NULL AS row_id
    FROM dated_order
    UNION ALL
    SELECT order_id, (order_date AT TIME ZONE 'UTC')::DATE, total_amount, received_at, row_id
    FROM staged_order
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
),
judged AS (
    SELECT ${partition_of_order_date} AS partition_name,
           total_amount,
           row_id IS NOT NULL AS is_staged,
           row_number() OVER (
               PARTITION BY order_id, order_date ORDER BY received_at NULLS FIRST, row_id
           ) = 1 AS is_kept
    FROM offered
)
SELECT partition_name,
       count(*) FILTER (NOT is_staged) AS rows_before,
       count(*) FILTER (is_staged AND is_kept) AS rows_added,
       count(*) FILTER (NOT is_kept) AS rows_skipped,
       count(*) FILTER (is_kept) AS rows_after,
       coalesce(sum(total_amount) FILTER (is_kept), 0)::DECIMAL(38, 2) AS total_amount
FROM unnest(['2024_05', '2024_06', '2024_07', 'default']) AS p(partition_name)
LEFT JOIN judged USING (partition_name)
GROUP BY partition_name
