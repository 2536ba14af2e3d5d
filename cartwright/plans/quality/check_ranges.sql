SELECT 'staged_order' AS table_name, row_id, 'total_amount' AS column_name,
       total_amount AS bad_value
FROM staged_order
WHERE total_amount < 0
UNION ALL
SELECT 'staged_order_item', row_id, 'unit_price', unit_price
FROM staged_order_item
WHERE unit_price < 0
UNION ALL
SELECT 'staged_order_item', row_id, 'quantity', quantity::DECIMAL(12, 2)
FROM staged_order_item
WHERE quantity <= 0
