WITH winners AS (${valid_order_versions})
SELECT winners.*,
       CASE
           WHEN old.order_id IS NULL THEN 'inserted'
           WHEN old = winners THEN 'unchanged'
           ELSE 'updated'
       END AS action
FROM winners LEFT JOIN shop_order AS old ON old.order_id = winners.order_id
UNION ALL
SELECT *, 'unchanged' FROM shop_order ANTI JOIN winners USING (order_id)
