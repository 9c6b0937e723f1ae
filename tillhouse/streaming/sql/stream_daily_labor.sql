-- Daily labor per location over the distinct live entries.
-- depends_on: staff_time_entry
SELECT
    business_id, time_entry_date AS shift_date, count(*) AS entry_count,
    coalesce(sum(total_hours), 0) AS total_hours, coalesce(sum(total_wages), 0) AS total_wages,
    count(*) FILTER (worked_morning_shift) AS morning_shift_count,
    count(*) FILTER (worked_evening_shift) AS evening_shift_count
FROM staff_time_entry WHERE time_entry_date IS NOT NULL GROUP BY ALL
