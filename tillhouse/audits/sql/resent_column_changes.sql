-- Per raw table and column, the records whose deliveries disagree on it.
WITH stored AS (
    SELECT 'pos_orders' AS table_name, order_id AS id, to_json(t) AS content FROM pos_orders t
    UNION ALL SELECT 'order_checks', check_id, to_json(t) FROM order_checks t
    UNION ALL SELECT 'order_check_selections', selection_id, to_json(t)
    FROM order_check_selections t
    UNION ALL SELECT 'time_entries', time_entry_id, to_json(t) FROM time_entries t
), cells AS (
    SELECT
        table_name, id, unnest(json_keys(content)) AS column_name, unnest(content -> '$.*') AS cell
    FROM stored WHERE id IS NOT NULL
)
SELECT table_name, column_name, count(*) AS changed_records
FROM (SELECT table_name, column_name, id FROM cells GROUP BY ALL HAVING count(DISTINCT cell) > 1)
GROUP BY ALL
