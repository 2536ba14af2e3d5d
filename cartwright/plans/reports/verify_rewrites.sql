WITH results (question, form, content) AS (
    SELECT 'year', 1, r::VARCHAR FROM (${orders_in_year_extract}) AS r
    UNION ALL SELECT 'year', 2, r::VARCHAR FROM (${orders_in_year}) AS r
    UNION ALL SELECT 'day', 1, r::VARCHAR FROM (${orders_on_day_trunc}) AS r
    UNION ALL SELECT 'day', 2, r::VARCHAR FROM (${orders_on_day}) AS r
    UNION ALL SELECT 'search', 1, r::VARCHAR FROM (${search_products_ilike}) AS r
    UNION ALL SELECT 'search', 2, r::VARCHAR FROM (${search_products}) AS r
    UNION ALL SELECT 'best_sellers', 1, r::VARCHAR FROM (${top_product_names}) AS r
    UNION ALL SELECT 'best_sellers', 2, r::VARCHAR FROM (${top_products}) AS r
    UNION ALL SELECT 'revenue', 1, r::VARCHAR FROM (${revenue_by_status}) AS r
    UNION ALL SELECT 'revenue', 2, r::VARCHAR FROM (${revenue_by_status_partitioned}) AS r
    UNION ALL SELECT 'month_top', 1, r::VARCHAR FROM (${top_products_in_month}) AS r
    UNION ALL SELECT 'month_top', 2, r::VARCHAR FROM (${top_products_in_month_partitioned}) AS r
),
plain AS (SELECT question, content FROM results WHERE form = 1),
tuned AS (SELECT question, content FROM results WHERE form = 2),
lost AS (FROM plain EXCEPT ALL FROM tuned),
gained AS (FROM tuned EXCEPT ALL FROM plain),
counts AS (
    SELECT asked AS question,
           (SELECT count(*) FROM plain WHERE question = asked) AS first_rows,
           (SELECT count(*) FROM tuned WHERE question = asked) AS second_rows,
           (SELECT count(*) FROM lost WHERE question = asked) AS only_first,
           (SELECT count(*) FROM gained WHERE question = asked) AS only_second
    FROM unnest(['year', 'day', 'search', 'best_sellers', 'revenue', 'month_top']) AS q(asked)
)
SELECT *, only_first = 0 AND only_second = 0 AS agree
FROM counts
