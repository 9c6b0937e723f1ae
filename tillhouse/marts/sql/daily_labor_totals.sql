-- Labor per business and day for the days that have entries, over all of history.
-- depends_on: staff_time_entry
SELECT
    time_entry_date AS shift_date, business_id, business_name, business_address, business_type,
    coalesce(sum(total_hours), 0) AS total_hours, coalesce(sum(total_wages), 0) AS total_wages,
    count(*) FILTER (worked_morning_shift) AS morning_shift_count,
    count(*) FILTER (worked_evening_shift) AS evening_shift_count,
    morning_shift_count + evening_shift_count AS total_shift_count
FROM staff_time_entry GROUP BY 1, 2, 3, 4, 5
