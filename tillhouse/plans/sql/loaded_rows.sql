-- The id, times and origin of each row that the daily feeds bring to the four raw tables.
-- depends_on: loaded_orders, loaded_checks, loaded_selections, loaded_time_entries
SELECT
    table_name, own_id, created_date, modified_date, total_amount,
    batch_id, location_id, extract_date
FROM (
    SELECT 'pos_orders' AS table_name, order_id AS own_id, * FROM loaded_orders
    UNION ALL BY NAME SELECT 'order_checks' AS table_name, check_id AS own_id, * FROM loaded_checks
    UNION ALL BY NAME
    SELECT 'order_check_selections' AS table_name, selection_id AS own_id, * FROM loaded_selections
    UNION ALL BY NAME
    SELECT 'time_entries' AS table_name, time_entry_id AS own_id, * FROM loaded_time_entries
)
