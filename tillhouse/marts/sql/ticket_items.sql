-- Each selection row with each valid row of its order.
-- depends_on: valid_orders
SELECT
    selection_id AS ticket_item_id, ticket_id, business_id, business_name, business_address,
    display_name AS item_name, price AS item_price, tax AS item_tax_amount,
    price + tax AS item_total_amount, quantity AS item_quantity,
    opened_date AS ticket_opened_date, paid_date AS ticket_paid_date,
    closed_date AS ticket_closed_date
FROM valid_orders JOIN order_check_selections ON order_id = ticket_id
