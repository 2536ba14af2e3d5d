WITH needles AS (
    SELECT needle, count(DISTINCT request_id) AS request_count
    FROM search_request
    WHERE search_field = 'customer_email' AND needle IS NOT NULL
    GROUP BY needle
)
SELECT needle, request_count,
       count(customer_id) AS match_count,
       min(customer_id) AS first_customer_id,
       max(customer_id) AS last_customer_id
FROM needles LEFT JOIN shop_customer ON contains(email, needle)
GROUP BY ALL
