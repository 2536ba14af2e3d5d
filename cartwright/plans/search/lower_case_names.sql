SELECT product_id, text AS name, ${lower_case_text} AS lowered
FROM (SELECT product_id, name AS text FROM shop_product)
