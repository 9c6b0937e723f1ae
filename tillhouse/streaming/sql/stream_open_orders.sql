-- Orders of which no delivery is closed, voided, deleted or a test.
SELECT
    order_id, restaurant_external_id AS business_id,
    min(opened_date) - to_hours(7) AS opened_date,
    max(modified_date) - to_hours(7) AS last_modified, count(*) AS delivery_count
FROM pos_orders WHERE order_id IS NOT NULL
GROUP BY 1, 2
HAVING count(closed_date) + count(void_date) + count(*) FILTER (deleted OR created_in_test_mode) = 0
