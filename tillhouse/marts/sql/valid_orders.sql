-- The order's side of a ticket: valid order rows in local time.
SELECT
    order_id AS ticket_id,
    restaurant_external_id AS business_id,
    restaurant_name AS business_name,
    restaurant_address AS business_address,
    CASE WHEN contains(lower(restaurant_name), 'corner mart') THEN 'GROCERY' ELSE 'RESTAURANT' END
        AS business_type,
    source AS order_type,
    approval_status,
    server_id AS employee_server_id,
    number_of_guests,
    opened_date - to_hours(7) AS opened_date,
    paid_date - to_hours(7) AS paid_date,
    closed_date - to_hours(7) AS closed_date
FROM pos_orders
WHERE NOT deleted AND NOT created_in_test_mode AND void_date IS NULL
