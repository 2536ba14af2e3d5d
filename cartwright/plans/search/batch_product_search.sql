WITH needles AS MATERIALIZED (${product_needles}),
names AS MATERIALIZED (${lower_case_names})
SELECT needle, product_id, name, count(*) OVER (PARTITION BY needle) AS match_count
FROM needles JOIN names ON contains(lowered, term)
QUALIFY row_number() OVER (PARTITION BY needle ORDER BY product_id) <= 50
