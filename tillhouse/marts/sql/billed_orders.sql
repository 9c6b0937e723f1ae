-- Each valid order row with each row of its checks, or with nulls.
-- depends_on: valid_orders
SELECT
    o.* EXCLUDE (opened_date, paid_date, closed_date),
    c.amount, c.tax_amount, c.total_amount, o.opened_date, o.paid_date, o.closed_date, c.check_id
FROM valid_orders o LEFT JOIN order_checks c ON c.order_id = o.ticket_id
