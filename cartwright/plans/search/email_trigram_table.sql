SELECT DISTINCT substr(email, start, 3) AS trigram, customer_id
FROM (SELECT *, unnest(range(1, length(email) - 1)) AS start FROM shop_customer)
