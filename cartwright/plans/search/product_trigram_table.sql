SELECT DISTINCT substr(lowered, start, 3) AS trigram, product_id
FROM (SELECT *, unnest(range(1, length(lowered) - 1)) AS start FROM (${lower_case_names}))
