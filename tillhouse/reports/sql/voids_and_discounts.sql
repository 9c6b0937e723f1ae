-- Each server's voided lines and discounts, beside their location's void rate.
-- depends_on: current_ticket_items
SELECT
    *,
    voided_lines / line_count AS void_rate,
    sum(voided_lines) OVER location / sum(line_count) OVER location AS business_void_rate
FROM (
    SELECT
        business_id, server_id, count(*) AS line_count, count(*) FILTER (voided) AS voided_lines,
        coalesce(sum(price) FILTER (voided), 0) AS voided_amount,
        coalesce(sum(pre_discount_price - price)
            FILTER (voided IS NOT TRUE AND pre_discount_price > price), 0) AS discount_amount
    FROM current_ticket_items GROUP BY ALL
)
WINDOW location AS (PARTITION BY business_id)
