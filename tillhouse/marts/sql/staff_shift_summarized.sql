-- Labor of every business for every day from the first summary day to the run date.
-- depends_on: staff_time_entry
WITH grid AS (
    SELECT
        unnest(generate_series(DATE '2024-09-01', DATE '2025-11-03', INTERVAL 1 DAY))::DATE
            AS shift_date,
        *
    FROM (SELECT DISTINCT COLUMNS('^business_') FROM staff_time_entry)
)
SELECT
    grid.*,
    coalesce(sum(total_hours), 0) AS total_hours,
    coalesce(sum(total_wages), 0) AS total_wages,
    count(*) FILTER (worked_morning_shift) AS morning_shift_count,
    count(*) FILTER (worked_evening_shift) AS evening_shift_count,
    morning_shift_count + evening_shift_count AS total_shift_count,
    EXISTS (FROM us_holidays WHERE holiday_date = grid.shift_date) AS is_holiday
FROM grid NATURAL LEFT JOIN (SELECT *, time_entry_date AS shift_date FROM staff_time_entry)
GROUP BY 1, 2, 3, 4, 5
