WITH totals AS (
    SELECT ${partition_of_order_date} AS partition_name, product_id, sum(quantity)::BIGINT AS units
    FROM dated_order_item
    GROUP BY ALL
)
SELECT partition_name, (row_number() OVER ranking)::INTEGER AS position, product_id, units
FROM totals
WINDOW ranking AS (
    PARTITION BY partition_name ORDER BY units DESC NULLS FIRST, product_id NULLS LAST
)
QUALIFY position <= 10
