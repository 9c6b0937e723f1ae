-- Daily totals of both sales marts, as published and with their collapsing or repeating undone.
-- depends_on: tickets, billed_orders, ticket_items
WITH amounts AS (
    SELECT 'ticket' AS kind, business_id, opened_date, total_amount AS amount FROM tickets
    UNION ALL SELECT 'check', business_id, opened_date, total_amount
    FROM (SELECT DISTINCT * FROM billed_orders)
    UNION ALL SELECT 'item', business_id, ticket_opened_date, item_total_amount FROM ticket_items
    UNION ALL SELECT 'distinct item', business_id, ticket_opened_date, item_total_amount
    FROM (SELECT DISTINCT * FROM ticket_items)
)
SELECT
    business_id,
    opened_date::DATE AS business_date,
    coalesce(sum(amount) FILTER (kind = 'ticket'), 0) AS ticket_total,
    coalesce(sum(amount) FILTER (kind = 'check'), 0) AS check_total,
    check_total - ticket_total AS collapsed_amount,
    coalesce(sum(amount) FILTER (kind = 'item'), 0) AS item_total,
    coalesce(sum(amount) FILTER (kind = 'distinct item'), 0) AS distinct_item_total,
    item_total - distinct_item_total AS repeated_amount
FROM amounts GROUP BY 1, 2
