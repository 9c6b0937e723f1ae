-- What each batch has left in each raw table once all responses have arrived.
-- depends_on: loaded_rows
SELECT
    table_name, batch_id, count(*) AS row_count, count(DISTINCT own_id) AS distinct_ids,
    max(modified_date) AS last_modified
FROM loaded_rows GROUP BY ALL
