-- Rows with and without exact copies, per raw table and month created.
WITH stored AS (
    SELECT 'pos_orders' AS table_name, order_id AS id, created_date, to_json(t) AS content
    FROM pos_orders t
    UNION ALL SELECT 'order_checks', check_id, created_date, to_json(t) FROM order_checks t
    UNION ALL SELECT 'order_check_selections', selection_id, created_date, to_json(t)
    FROM order_check_selections t
    UNION ALL SELECT 'time_entries', time_entry_id, created_date, to_json(t) FROM time_entries t
)
SELECT
    table_name, date_trunc('month', created_date)::DATE AS created_month, count(*) AS rows_before,
    count(DISTINCT content) AS rows_after, count(DISTINCT id) AS distinct_ids
FROM stored GROUP BY ALL
