-- Worked time whose employee, or whose job for that employee, is on no roster.
-- depends_on: staff_time_entry, loaded_employees, load_employee_jobs
SELECT
    business_id, staff_id, role_id,
    CASE
        WHEN NOT EXISTS (FROM loaded_employees WHERE employee_id = staff_id) THEN 'unknown_employee'
        WHEN role_id IS NOT NULL AND NOT EXISTS (
            FROM load_employee_jobs WHERE employee_id = staff_id AND job_id = role_id
        ) THEN 'job_not_assigned'
    END AS problem,
    entry_count, total_hours, total_wages
FROM (
    SELECT
        business_id, staff_id, role_id, count(*) AS entry_count,
        coalesce(sum(total_hours), 0) AS total_hours, coalesce(sum(total_wages), 0) AS total_wages
    FROM staff_time_entry WHERE staff_id != '' GROUP BY ALL
)
WHERE problem IS NOT NULL
