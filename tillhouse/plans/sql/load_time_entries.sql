-- The time entry table after loading its feed into an empty warehouse.
-- depends_on: loaded_time_entries
SELECT * EXCLUDE (batch_id, location_id, extract_date, position) FROM loaded_time_entries
