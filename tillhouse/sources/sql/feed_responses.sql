-- The responses of all feeds. `records` is null unless the answer is a usable JSON array.
SELECT
    *,
    CASE WHEN status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY'
        THEN try_cast(body AS JSON) -> '$[*]' END AS records
FROM (
    SELECT 'orders' AS feed, * FROM order_pages
    UNION ALL BY NAME SELECT 'time_entries' AS feed, 1 AS page, * FROM time_entry_responses
    UNION ALL BY NAME SELECT 'employees' AS feed, 1 AS page, * FROM employee_responses
)
