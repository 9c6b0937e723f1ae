-- The latest version of each selection whose order is valid in its own latest version.
WITH newest_orders AS (
    SELECT DISTINCT ON (order_id) * FROM pos_orders
    ORDER BY modified_date DESC, void_date DESC, deleted DESC, created_in_test_mode DESC,
        opened_date DESC, restaurant_external_id DESC, server_id DESC
), newest_lines AS (
    SELECT DISTINCT ON (selection_id) * FROM order_check_selections WHERE selection_id IS NOT NULL
    ORDER BY modified_date DESC, voided DESC, order_id DESC, item_id DESC, sales_category_id DESC,
        display_name DESC, quantity DESC, price DESC, pre_discount_price DESC,
        receipt_line_price DESC
)
SELECT
    selection_id, order_id, restaurant_external_id AS business_id, server_id,
    (opened_date - to_hours(7))::DATE AS business_date,
    item_id, sales_category_id, display_name, quantity, price, pre_discount_price, l.voided,
    receipt_line_price
FROM newest_lines l JOIN newest_orders o USING (order_id)
WHERE NOT o.deleted AND NOT o.created_in_test_mode AND o.void_date IS NULL
