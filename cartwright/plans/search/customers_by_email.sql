SELECT name, email
FROM shop_customer
WHERE contains(email, 'customer123')
