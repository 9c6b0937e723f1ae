-- The distinct items of each order.
-- depends_on: current_ticket_items
SELECT DISTINCT order_id, item_id FROM current_ticket_items
WHERE voided IS NOT TRUE AND item_id IS NOT NULL
