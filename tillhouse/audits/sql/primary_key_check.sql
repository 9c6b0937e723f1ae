-- Null and repeated keys of the labor and ticket marts.
-- depends_on: staff_time_entry, tickets
SELECT table_name, key_value, count(*) AS row_count, table_name = 'staff_time_entry' AS blocking
FROM (
    SELECT 'staff_time_entry' AS table_name, staff_time_entry_id AS key_value FROM staff_time_entry
    UNION ALL SELECT 'tickets', ticket_id FROM tickets
)
GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1
