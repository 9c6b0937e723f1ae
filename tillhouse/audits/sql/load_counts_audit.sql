-- Rows and ids that each batch of each feed leaves in each of the six tables.
-- depends_on: accepted_records
SELECT
    CASE entity
        WHEN 'order' THEN 'pos_orders'
        WHEN 'check' THEN 'order_checks'
        WHEN 'selection' THEN 'order_check_selections'
        WHEN 'time_entry' THEN 'time_entries'
        WHEN 'employee' THEN 'employees'
        ELSE 'employee_jobs'
    END AS table_name,
    batch_id, location_id, extract_date,
    count(*) AS row_count, count(DISTINCT scalars['guid']) AS distinct_ids
FROM accepted_records GROUP BY ALL
