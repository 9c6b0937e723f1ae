-- The rows in which the rebuilt sales summary differs from the one before the loads.
-- depends_on: tickets_summarized, summaries_after_load
SELECT
    n.business_date, n.business_id, n.business_name, n.business_address,
    if(o.business_date IS NULL, 'insert', 'update') AS change_type,
    o.ticket_count AS old_ticket_count, n.ticket_count AS new_ticket_count,
    o.total_ticket_amount AS old_total_amount, n.total_ticket_amount AS new_total_amount
FROM (FROM summaries_after_load WHERE scope = 'all') n LEFT JOIN tickets_summarized o
    ON o.business_date = n.business_date AND o.business_id = n.business_id
    AND o.business_name IS NOT DISTINCT FROM n.business_name
    AND o.business_address IS NOT DISTINCT FROM n.business_address
WHERE change_type = 'insert'
    OR old_ticket_count != new_ticket_count OR old_total_amount != new_total_amount
