-- Each version of an employee's details, with the days it was valid.
-- depends_on: loaded_employees
WITH sightings AS (
    SELECT DISTINCT ON (employee_id, extract_date)
        *, [first_name, last_name, email, deleted::VARCHAR, restaurant_external_id] AS details
    FROM loaded_employees WHERE employee_id IS NOT NULL
    ORDER BY batch_id DESC, position DESC
), starts AS (
    FROM sightings
    QUALIFY details IS DISTINCT FROM lag(details)
        OVER (PARTITION BY employee_id ORDER BY extract_date)
)
SELECT
    employee_id, extract_date AS valid_from,
    lead(extract_date) OVER (PARTITION BY employee_id ORDER BY extract_date) AS valid_to,
    first_name, last_name, email, deleted, restaurant_external_id
FROM starts
