WITH cohorts AS (
    SELECT customer_id,
           date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS signup_month,
           count(*) OVER (PARTITION BY signup_month) AS cohort_size
    FROM shop_customer
)
SELECT signup_month,
       date_diff('month', signup_month, (order_date AT TIME ZONE 'UTC')::DATE)::INTEGER
           AS month_offset,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       sum(total_amount)::DECIMAL(38, 2) AS total_sales
FROM shop_order JOIN cohorts USING (customer_id)
GROUP BY ALL
