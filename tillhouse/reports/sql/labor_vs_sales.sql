-- Daily labor cost ratio, sales per hour and tickets per shift.
-- depends_on: sales_and_labor_days
SELECT
    business_id, business_date, sales AS sales_amount, hours_worked AS total_hours,
    wages AS total_wages,
    wages / nullif(sales, 0) AS labor_cost_ratio,
    sales / nullif(hours_worked, 0) AS sales_per_hour,
    coalesce(lunches, 0) / nullif(mornings, 0) AS lunch_tickets_per_shift,
    coalesce(dinners, 0) / nullif(evenings, 0) AS dinner_tickets_per_shift,
    is_holiday
FROM sales_and_labor_days
