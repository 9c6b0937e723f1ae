-- The line-item mart rebuilt once the order feed is appended to the stored rows.
-- depends_on: load_orders, load_order_selections
SELECT
    selection_id AS ticket_item_id, order_id AS ticket_id, restaurant_external_id AS business_id,
    restaurant_name AS business_name, restaurant_address AS business_address,
    display_name AS item_name, price AS item_price, tax AS item_tax_amount,
    price + tax AS item_total_amount, quantity AS item_quantity,
    opened_date - to_hours(7) AS ticket_opened_date, paid_date - to_hours(7) AS ticket_paid_date,
    closed_date - to_hours(7) AS ticket_closed_date
FROM (FROM pos_orders UNION ALL FROM load_orders) o
JOIN (FROM order_check_selections UNION ALL FROM load_order_selections) USING (order_id)
WHERE NOT deleted AND NOT created_in_test_mode AND o.void_date IS NULL
