-- Sales per business and day for the days that have tickets, over all of history.
-- depends_on: tickets
SELECT
    opened_date::DATE AS business_date, business_id, business_name, business_address, business_type,
    count(ticket_id) AS ticket_count,
    count(*) FILTER (opened_date::TIME BETWEEN '11:00' AND '14:00') AS lunch_ticket_count,
    count(*) FILTER (opened_date::TIME BETWEEN '17:00' AND '22:00') AS dinner_ticket_count,
    avg(total_amount) AS avg_ticket_amount, sum(total_amount) AS total_ticket_amount,
    min(total_amount) AS min_ticket_amount, max(total_amount) AS max_ticket_amount
FROM tickets GROUP BY ALL
