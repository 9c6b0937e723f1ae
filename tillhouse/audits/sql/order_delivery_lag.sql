-- Order deliveries per location by the days between the order and its extract day.
-- depends_on: loaded_orders
SELECT
    *,
    sum(delivery_count) OVER (PARTITION BY location_id ORDER BY lag_days)
        / sum(delivery_count) OVER (PARTITION BY location_id) AS share_by_then
FROM (
    SELECT
        location_id, (extract_date - (opened_date - to_hours(7))::DATE)::INT AS lag_days,
        count(*) AS delivery_count
    FROM loaded_orders WHERE opened_date IS NOT NULL GROUP BY ALL
)
