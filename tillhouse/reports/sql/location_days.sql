-- One daily sales series per location id.
-- depends_on: tickets_summarized
SELECT
    business_id, business_date, is_holiday,
    sum(total_ticket_amount) AS sales_amount, sum(ticket_count) AS ticket_count,
    sum(lunch_ticket_count) AS lunches, sum(dinner_ticket_count) AS dinners
FROM tickets_summarized GROUP BY ALL
