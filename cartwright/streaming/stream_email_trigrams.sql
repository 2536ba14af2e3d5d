SELECT trigram,
       count(*) AS customer_count,
       min(customer_id) AS first_customer_id,
       max(customer_id) AS last_customer_id
FROM (${email_trigram_table})
GROUP BY trigram
