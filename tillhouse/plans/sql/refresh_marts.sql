-- Rows, businesses and a money total of the five marts and their brand copies.
-- depends_on: tickets, ticket_items, staff_time_entry, tickets_summarized, staff_shift_summarized
WITH published AS (
    SELECT 'tickets' AS mart, business_id, business_name, total_amount AS amount FROM tickets
    UNION ALL SELECT 'ticket_items', business_id, business_name, item_total_amount FROM ticket_items
    UNION ALL SELECT 'staff_time_entry', business_id, business_name, total_wages
    FROM staff_time_entry
    UNION ALL
    SELECT 'tickets_summarized', business_id, business_name, total_ticket_amount::DECIMAL(33, 6)
    FROM tickets_summarized
    UNION ALL SELECT 'staff_shift_summarized', business_id, business_name, total_wages
    FROM staff_shift_summarized
), targets AS (
    SELECT
        scope,
        unnest([
            'tickets', 'ticket_items', 'staff_time_entry',
            'tickets_summarized', 'staff_shift_summarized'
        ]) AS mart
    FROM (SELECT unnest(['all', 'brand']) AS scope)
)
SELECT
    scope, t.mart, count(p.mart) AS row_count, count(DISTINCT business_id) AS business_count,
    coalesce(sum(amount), 0) AS control_total
FROM targets t LEFT JOIN published p
    ON p.mart = t.mart AND (scope = 'all' OR starts_with(lower(business_name), 'corner mart'))
GROUP BY ALL
