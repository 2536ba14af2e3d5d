WITH wide AS (
    SELECT 'shop_customer' AS table_name, ${column_statistics} FROM shop_customer
    UNION ALL BY NAME
    SELECT 'shop_product' AS table_name, ${column_statistics} FROM shop_product
    UNION ALL BY NAME
    SELECT 'shop_order' AS table_name, ${column_statistics} FROM shop_order
    UNION ALL BY NAME
    SELECT 'shop_order_item' AS table_name, ${column_statistics} FROM shop_order_item
    UNION ALL BY NAME
    SELECT 'shop_payment' AS table_name, ${column_statistics} FROM shop_payment
    UNION ALL BY NAME
    SELECT 'dated_order' AS table_name, ${column_statistics} FROM dated_order
    UNION ALL BY NAME
    SELECT 'dated_order_item' AS table_name, ${column_statistics} FROM dated_order_item
),
described AS (
    SELECT table_name, column_name, unnest(found)
    FROM wide UNPIVOT (found FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name, row_count, null_count, distinct_count,
       if(is_instant, strftime(lowest::TIMESTAMPTZ AT TIME ZONE 'UTC', '%x %X.%f'), lowest)
           AS min_value,
       if(is_instant, strftime(highest::TIMESTAMPTZ AT TIME ZONE 'UTC', '%x %X.%f'), highest)
           AS max_value
FROM described
