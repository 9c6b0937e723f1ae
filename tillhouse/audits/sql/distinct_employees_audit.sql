-- The employees in each batch of time entries.
-- depends_on: loaded_time_entries
SELECT DISTINCT batch_id, employee_id, location_id, extract_date
FROM loaded_time_entries WHERE employee_id != ''
