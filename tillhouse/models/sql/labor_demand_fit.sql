-- The least-squares line of hours on tickets over each location's staffed days.
-- depends_on: sales_and_labor_days
SELECT
    * EXCLUDE (intercept, slope),
    if(abs(intercept) < 1e-9, 0, intercept) AS base_hours,
    if(abs(slope) < 1e-9, 0, slope) AS hours_per_ticket
FROM (
    SELECT
        business_id, count(*) AS day_count, avg(tickets) AS mean_tickets,
        sum(hours_worked) / day_count AS mean_hours,
        (day_count * sum(tickets::INT * hours_worked) - sum(tickets)::BIGINT * sum(hours_worked))
            / nullif(day_count * sum(tickets * tickets) - sum(tickets) * sum(tickets), 0) AS slope,
        mean_hours - coalesce(slope, 0) * mean_tickets AS intercept
    FROM sales_and_labor_days WHERE hours_worked > 0 GROUP BY business_id
)
