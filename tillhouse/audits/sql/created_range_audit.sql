-- The range of creation times that each order batch brings to each table.
-- depends_on: loaded_rows
SELECT
    table_name, batch_id, location_id, extract_date,
    min(created_date) AS earliest_created, max(created_date) AS latest_created
FROM loaded_rows WHERE table_name != 'time_entries' AND created_date IS NOT NULL
GROUP BY ALL
