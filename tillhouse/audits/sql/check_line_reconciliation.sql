-- Standing checks whose amount is not the sum of their standing lines.
WITH newest_checks AS (
    SELECT DISTINCT ON (check_id) * FROM order_checks WHERE check_id IS NOT NULL
    ORDER BY modified_date DESC, voided DESC, deleted DESC, amount DESC, order_id DESC
), newest_lines AS (
    SELECT DISTINCT ON (selection_id) * FROM order_check_selections WHERE selection_id IS NOT NULL
    ORDER BY modified_date DESC, voided DESC, price DESC, check_id DESC
)
SELECT
    c.check_id, c.order_id, c.amount, count(selection_id) AS line_count,
    coalesce(sum(price), 0) AS line_amount, c.amount - line_amount AS difference
FROM newest_checks c LEFT JOIN newest_lines l ON l.check_id = c.check_id AND l.voided IS NOT TRUE
WHERE c.voided IS NOT TRUE AND c.deleted IS NOT TRUE
GROUP BY 1, 2, 3 HAVING difference IS DISTINCT FROM 0
