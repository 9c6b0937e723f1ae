-- Each batch's rows in the three order tables after an undisturbed load.
-- depends_on: loaded_rows
SELECT
    batch_id,
    count(*) FILTER (table_name = 'pos_orders') AS order_rows,
    count(*) FILTER (table_name = 'order_checks') AS check_rows,
    count(*) FILTER (table_name = 'order_check_selections') AS selection_rows,
    coalesce(sum(total_amount), 0) AS total_amount
FROM loaded_rows WHERE table_name != 'time_entries'
GROUP BY batch_id
