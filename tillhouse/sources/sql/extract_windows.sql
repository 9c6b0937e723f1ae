-- Every request window, with the stored rows changed in it and the batches fetched for it.
WITH windows AS (
    SELECT
        external_id AS location_id, feed, day::DATE AS extract_date,
        day - INTERVAL 4 HOUR AS window_start, day + INTERVAL 20 HOUR AS window_end
    FROM (
        SELECT
            *, unnest(generate_series(DATE '2024-09-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS day
        FROM (SELECT external_id, unnest(['orders', 'time_entries']) AS feed FROM locations)
    )
), changes AS (
    SELECT 'orders' AS feed, restaurant_external_id, modified_date FROM pos_orders
    UNION ALL SELECT 'time_entries', restaurant_external_id, modified_date FROM time_entries
), fetches AS (
    SELECT 'orders' AS feed, location_id, extract_date, batch_id FROM order_pages
    UNION SELECT 'time_entries', location_id, extract_date, batch_id FROM time_entry_responses
)
SELECT
    w.*,
    (
        SELECT count(*) FROM changes c
        WHERE c.feed = w.feed AND c.restaurant_external_id = w.location_id
            AND c.modified_date >= w.window_start AND c.modified_date < w.window_end
    ) AS stored_rows,
    (
        SELECT count(*) FROM fetches f
        WHERE f.feed = w.feed AND f.location_id = w.location_id AND f.extract_date = w.extract_date
    ) AS batch_count
FROM windows w
