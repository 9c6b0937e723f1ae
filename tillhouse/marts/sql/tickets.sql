-- Valid orders with their check amounts. Checks with equal amounts collapse.
-- depends_on: billed_orders
SELECT DISTINCT * EXCLUDE (check_id) FROM billed_orders
