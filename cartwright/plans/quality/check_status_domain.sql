SELECT row_id, order_id, status
FROM staged_order
WHERE status NOT IN ('CREATED', 'PAID', 'SHIPPED', 'COMPLETED', 'CANCELLED')
