-- What is left of each business's weekly sales after wages.
-- depends_on: weekly_sales, staff_shift_summarized
WITH both_sides AS (
    SELECT business_id, business_name, week_start, ticket_count, sales_amount, 0 AS wages
    FROM weekly_sales
    UNION ALL
    SELECT business_id, business_name, trunc(shift_date, 'week'), 0, 0, total_wages
    FROM staff_shift_summarized
)
SELECT
    business_id,
    business_name,
    week_start,
    sum(ticket_count) AS ticket_count,
    cast(sum(sales_amount) AS decimal(22, 2)) AS sales_amount,
    cast(sum(wages) AS decimal(33, 6)) AS total_wages,
    cast(sum(both_sides.sales_amount - wages) AS decimal(33, 6)) AS margin,
    week_start + 6 < :run_date AS week_ended
FROM both_sides
GROUP BY business_id, business_name, week_start
