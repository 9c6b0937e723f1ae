-- Both daily summaries side by side per location id.
-- depends_on: location_days, staff_shift_summarized
WITH worked AS (
    SELECT
        business_id, shift_date AS business_date, is_holiday, sum(total_hours) AS all_hours,
        sum(total_wages) AS all_wages, sum(morning_shift_count) AS mornings,
        sum(evening_shift_count) AS evenings
    FROM staff_shift_summarized GROUP BY ALL
)
SELECT
    business_id, business_date, is_holiday, lunches, dinners, mornings, evenings,
    coalesce(ticket_count, 0) AS tickets, coalesce(sales_amount, 0) AS sales,
    coalesce(all_hours, 0) AS hours_worked, coalesce(all_wages, 0) AS wages
FROM location_days FULL JOIN worked USING (business_id, business_date, is_holiday)
