-- Records whose parent or children are missing.
SELECT problem, record_id, count(*) AS row_count
FROM (
    SELECT 'order_without_check' AS problem, order_id AS record_id
    FROM pos_orders ANTI JOIN order_checks USING (order_id)
    UNION ALL SELECT 'check_without_order', check_id
    FROM order_checks ANTI JOIN pos_orders USING (order_id)
    UNION ALL SELECT 'check_without_selection', check_id
    FROM order_checks ANTI JOIN order_check_selections USING (check_id)
    UNION ALL SELECT 'selection_without_order', selection_id
    FROM order_check_selections ANTI JOIN pos_orders USING (order_id)
    UNION ALL SELECT 'selection_without_check', selection_id
    FROM order_check_selections ANTI JOIN order_checks USING (check_id)
)
GROUP BY ALL
