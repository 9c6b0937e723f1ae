-- Sales and wages per location by the till's own day.
-- depends_on: staff_time_entry
WITH dated_tickets AS (
    SELECT DISTINCT
        order_id, restaurant_external_id AS business_id, restaurant_name, restaurant_address,
        source, approval_status, server_id, number_of_guests, business_date,
        o.opened_date, o.paid_date, o.closed_date, amount, tax_amount, total_amount
    FROM pos_orders o LEFT JOIN order_checks USING (order_id)
    WHERE NOT o.deleted AND NOT o.created_in_test_mode AND o.void_date IS NULL
), sold AS (
    SELECT
        business_id, business_date, sum(total_amount) AS sales,
        sum(total_amount) FILTER ((opened_date - to_hours(7))::DATE != business_date) AS shifted
    FROM dated_tickets GROUP BY ALL
), worked AS (
    SELECT business_id, time_entry_date AS business_date, sum(total_wages) AS wages
    FROM staff_time_entry GROUP BY ALL
)
SELECT
    business_id, business_date, coalesce(sales, 0) AS sales_amount,
    coalesce(shifted, 0) AS shifted_amount, coalesce(wages, 0) AS total_wages,
    total_wages / nullif(sales, 0) AS labor_cost_ratio
FROM sold FULL JOIN worked USING (business_id, business_date)
WHERE business_date IS NOT NULL
