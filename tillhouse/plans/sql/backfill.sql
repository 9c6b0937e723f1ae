-- Rows and ids per table, location and extract day after a single load of the range.
-- depends_on: loaded_rows
SELECT
    table_name, location_id, extract_date,
    count(*) AS row_count, count(DISTINCT own_id) AS distinct_ids
FROM loaded_rows WHERE extract_date BETWEEN '2025-11-03' AND '2025-12-31'
GROUP BY ALL
