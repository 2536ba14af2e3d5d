SELECT product_id, name, category, price
FROM shop_product
WHERE name ILIKE '%42%'
ORDER BY product_id
LIMIT 50
