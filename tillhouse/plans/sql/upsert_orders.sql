-- The latest version of each order, stored or newly loaded.
-- depends_on: load_orders
SELECT DISTINCT ON (order_id) *
FROM (FROM pos_orders UNION ALL FROM load_orders)
WHERE order_id IS NOT NULL
ORDER BY modified_date DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
