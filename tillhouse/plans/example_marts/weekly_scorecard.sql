-- Sales, wages and what is left of one after the other, per location and finished week.
-- depends_on: tickets_summarized, staff_shift_summarized
WITH days AS (
    SELECT business_id, business_date, ticket_count, total_ticket_amount AS sales, 0 AS wages
    FROM tickets_summarized
    UNION ALL
    SELECT business_id, shift_date, 0, 0, total_wages
    FROM staff_shift_summarized
)
SELECT
    business_id,
    trunc(business_date, 'week') AS week_start,
    sum(ticket_count) AS ticket_count,
    cast(sum(sales) AS decimal(22, 2)) AS sales_amount,
    cast(sum(wages) AS decimal(22, 2)) AS wage_amount,
    cast(sum(sales) - sum(wages) AS decimal(22, 2)) AS sales_after_wages
FROM days
WHERE business_date < trunc(:run_date, 'week')
GROUP BY business_id, week_start
