-- Stored order rows by location, month and the first reason they are left out for.
SELECT
    restaurant_external_id AS business_id,
    date_trunc('month', opened_date - to_hours(7))::DATE AS month,
    CASE
        WHEN deleted THEN 'deleted'
        WHEN void_date IS NOT NULL THEN 'voided'
        WHEN created_in_test_mode THEN 'test'
        WHEN deleted IS NULL OR created_in_test_mode IS NULL THEN 'unknown_flag'
        ELSE 'valid'
    END AS outcome,
    count(*) AS row_count, count(DISTINCT order_id) AS order_count,
    count(*) FILTER (voided) AS flagged_voided_rows
FROM pos_orders GROUP BY ALL
