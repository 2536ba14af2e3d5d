WITH leading_column (table_name, value) AS (
    SELECT 'orders_by_date', epoch_us(order_date)::VARCHAR FROM shop_order
    UNION ALL SELECT 'orders_by_date_customer', epoch_us(order_date)::VARCHAR FROM shop_order
    UNION ALL SELECT 'orders_by_customer', customer_id::VARCHAR FROM shop_order
    UNION ALL SELECT 'orders_by_id', order_id::VARCHAR FROM shop_order
    UNION ALL SELECT 'lines_by_product', product_id::VARCHAR FROM shop_order_item
    UNION ALL SELECT 'payments_by_status', payment_status FROM shop_payment
    UNION ALL SELECT 'email_trigrams', trigram FROM (${email_trigram_table})
    UNION ALL SELECT 'name_trigrams', trigram FROM (${product_trigram_table})
    UNION ALL
    SELECT 'category_products', product_id::VARCHAR FROM shop_product WHERE category = 'Electrónica'
)
SELECT table_name, count(value) AS row_count, count(DISTINCT value) AS leading_values
FROM unnest([
    'orders_by_date', 'orders_by_date_customer', 'orders_by_customer', 'orders_by_id',
    'lines_by_product', 'payments_by_status', 'email_trigrams', 'name_trigrams', 'category_products'
]) AS built(table_name)
LEFT JOIN leading_column USING (table_name)
GROUP BY table_name
