-- Each name and address that a location was loaded under.
WITH seen AS (
    SELECT
        restaurant_external_id AS business_id, restaurant_name AS business_name,
        restaurant_address AS business_address,
        count(is_order) AS order_rows, count(*) - count(is_order) AS entry_rows,
        min(modified_date) AS first_seen, max(modified_date) AS last_seen
    FROM (SELECT true AS is_order, * FROM pos_orders UNION ALL BY NAME FROM time_entries)
    GROUP BY ALL
)
SELECT
    *,
    EXISTS (
        FROM locations WHERE external_id = business_id
            AND name IS NOT DISTINCT FROM business_name
            AND address IS NOT DISTINCT FROM business_address
    ) AS is_current
FROM seen
