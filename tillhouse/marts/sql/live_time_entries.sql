-- Each delivery of a live time entry, in local time, with wages and shift flags.
SELECT
    time_entry_id AS staff_time_entry_id, employee_id AS staff_id, job_id AS role_id,
    business_date AS time_entry_date,
    in_date - to_hours(7) AS clock_in, out_date - to_hours(7) AS clock_out,
    regular_hours AS total_hours, hourly_wage,
    regular_hours::DECIMAL(20, 4) * hourly_wage AS total_wages,
    ((total_hours < 0 OR total_hours >= 1) AND (
        clock_in::TIME <= '12:00' OR clock_out::TIME BETWEEN '13:00' AND '16:00'
    )) IS TRUE AS worked_morning_shift,
    ((total_hours < 0 OR total_hours >= 1) AND (
        clock_in::TIME BETWEEN '14:00' AND '15:00' OR hour(clock_out) >= 20
        OR clock_out::DATE - clock_in::DATE = 1
    )) IS TRUE AS worked_evening_shift,
    restaurant_external_id AS business_id, restaurant_name AS business_name,
    restaurant_address AS business_address,
    CASE WHEN contains(lower(restaurant_name), 'corner mart') THEN 'GROCERY' ELSE 'RESTAURANT' END
        AS business_type
FROM time_entries WHERE NOT deleted
