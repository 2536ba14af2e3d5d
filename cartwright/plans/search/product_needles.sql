SELECT text AS needle, ${lower_case_text} AS term
FROM (SELECT DISTINCT needle AS text FROM search_request WHERE search_field = 'product_name')
WHERE text IS NOT NULL
