CASE
    WHEN strftime(order_date, '%Y_%m') IN ('2024_05', '2024_06', '2024_07')
        THEN strftime(order_date, '%Y_%m')
    ELSE 'default'
END
