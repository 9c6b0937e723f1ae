-- The example SQL mart: sales and wages per location and finished week.
-- depends_on: sales_and_labor_days
SELECT
    business_id, date_trunc('week', business_date)::DATE AS week_start,
    sum(tickets)::BIGINT AS ticket_count, sum(sales) AS sales_amount,
    round(sum(wages), 2) AS wage_amount,
    round(sum(sales)::DECIMAL(33, 6) - sum(wages), 2) AS sales_after_wages
FROM sales_and_labor_days WHERE business_date < '2025-11-03'
GROUP BY ALL
