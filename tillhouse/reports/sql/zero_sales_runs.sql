-- Unbroken stretches of days without tickets.
-- depends_on: location_days
SELECT
    business_id, min(business_date) AS first_date, max(business_date) AS last_date,
    count(*) AS day_count, last_date = '2025-11-03' AS is_ongoing
FROM (
    SELECT
        *,
        business_date - (row_number() OVER (PARTITION BY business_id ORDER BY business_date))::INT
            AS run
    FROM location_days WHERE ticket_count = 0
)
GROUP BY business_id, run
