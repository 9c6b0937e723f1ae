-- Each employee id with the smallest id reachable through shared contact details.
-- depends_on: loaded_employees
WITH RECURSIVE contacts AS (
    SELECT DISTINCT
        employee_id,
        unnest([
            'email ' || nullif(lower(trim(email, ' ')), ''),
            'phone ' || nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), ''),
            'guid ' || nullif(v2_employee_guid, '')
        ]) AS detail
    FROM loaded_employees WHERE employee_id IS NOT NULL
), reached AS (
    SELECT employee_id, employee_id AS other FROM contacts
    UNION
    SELECT r.employee_id, b.employee_id
    FROM reached r JOIN contacts a ON a.employee_id = r.other JOIN contacts b USING (detail)
)
SELECT employee_id, min(other) AS person_id, count(*) AS group_size FROM reached GROUP BY ALL
