-- The periods in which an item's most used unit price stayed the same at a location.
-- depends_on: current_lines
WITH daily AS (
    SELECT business_id, item_id, business_date, receipt_line_price AS unit_price
    FROM current_lines
    WHERE voided IS NOT TRUE AND item_id IS NOT NULL AND business_date IS NOT NULL
        AND receipt_line_price IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY 1 = row_number() OVER (
        PARTITION BY business_id, item_id, business_date ORDER BY count(*) DESC, unit_price DESC
    )
), changes AS (
    FROM daily
    QUALIFY unit_price IS DISTINCT FROM lag(unit_price)
        OVER (PARTITION BY business_id, item_id ORDER BY business_date)
)
SELECT
    business_id, item_id, business_date AS valid_from, lead(business_date) OVER item AS valid_to,
    unit_price, unit_price - lag(unit_price) OVER item AS price_change
FROM changes
WINDOW item AS (PARTITION BY business_id, item_id ORDER BY business_date)
