-- Tickets and sales per business and week.
-- depends_on: tickets_summarized
SELECT
    business_id,
    business_name,
    trunc(business_date, 'week') AS week_start,
    sum(ticket_count) AS ticket_count,
    cast(sum(total_ticket_amount) AS decimal(22, 2)) AS sales_amount
FROM tickets_summarized
GROUP BY business_id, business_name, week_start
