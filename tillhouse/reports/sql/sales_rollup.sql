-- Ticket totals by month, business and type, with subtotals.
-- depends_on: tickets
SELECT
    CASE grouping(business_type, business_id, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'business' WHEN 3 THEN 'type' ELSE 'total'
    END AS level,
    business_type, business_id, month,
    count(ticket_id) AS ticket_count, count(DISTINCT ticket_id) AS order_count,
    coalesce(sum(amount), 0) AS amount, coalesce(sum(tax_amount), 0) AS tax_amount,
    coalesce(sum(total_amount), 0) AS total_amount
FROM (SELECT *, date_trunc('month', opened_date)::DATE AS month FROM tickets)
GROUP BY ROLLUP (business_type, business_id, month) HAVING count(*) > 0
