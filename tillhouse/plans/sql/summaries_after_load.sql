-- The sales summary rebuilt for 2025-12-31 once the order feed is appended to the stored rows:
-- with the whole feed (`scope` 'all'), and with its days from 2025-11-03 to that date ('due').
-- depends_on: loaded_orders, loaded_checks
WITH all_orders AS (
    SELECT *, unnest(['all', 'due']) AS scope
    FROM (FROM pos_orders UNION ALL BY NAME FROM loaded_orders)
), all_checks AS (
    SELECT *, unnest(['all', 'due']) AS scope
    FROM (FROM order_checks UNION ALL BY NAME FROM loaded_checks)
), all_tickets AS (
    SELECT DISTINCT
        o.scope, o.order_id, source, approval_status, server_id, number_of_guests,
        o.opened_date - to_hours(7) AS opened, o.paid_date, o.closed_date,
        amount, tax_amount, total_amount,
        restaurant_external_id AS business_id, restaurant_name AS business_name,
        restaurant_address AS business_address
    FROM all_orders o LEFT JOIN all_checks c ON c.order_id = o.order_id AND c.scope = o.scope
        AND (c.scope = 'all' OR c.extract_date BETWEEN '2025-11-03' AND '2025-12-31') IS NOT FALSE
    WHERE NOT o.deleted AND NOT o.created_in_test_mode AND o.void_date IS NULL
        AND (o.scope = 'all' OR o.extract_date BETWEEN '2025-11-03' AND '2025-12-31') IS NOT FALSE
), grid AS (
    SELECT
        unnest(generate_series(DATE '2024-09-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE
            AS business_date,
        *,
        CASE WHEN contains(lower(business_name), 'corner mart') THEN 'GROCERY' ELSE 'RESTAURANT' END
            AS business_type
    FROM (SELECT DISTINCT scope, business_id, business_name, business_address FROM all_tickets)
)
SELECT
    grid.*,
    count(order_id) AS ticket_count,
    count(*) FILTER (opened::TIME BETWEEN '11:00' AND '14:00') AS lunch_ticket_count,
    count(*) FILTER (opened::TIME BETWEEN '17:00' AND '22:00') AS dinner_ticket_count,
    coalesce(avg(total_amount), 0) AS avg_ticket_amount,
    coalesce(sum(total_amount), 0) AS total_ticket_amount,
    coalesce(min(total_amount), 0) AS min_ticket_amount,
    coalesce(max(total_amount), 0) AS max_ticket_amount,
    EXISTS (FROM us_holidays WHERE holiday_date = grid.business_date) AS is_holiday
FROM grid NATURAL LEFT JOIN (SELECT *, opened::DATE AS business_date FROM all_tickets)
GROUP BY 1, 2, 3, 4, 5, 6
