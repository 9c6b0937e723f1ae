-- Tips on checks against tips on time entries, per location, till day and employee.
WITH last_orders AS (
    SELECT DISTINCT ON (order_id) * FROM pos_orders WHERE order_id IS NOT NULL
    ORDER BY modified_date DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
), last_checks AS (
    SELECT DISTINCT ON (check_id) * FROM order_checks WHERE check_id IS NOT NULL
    ORDER BY modified_date DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
), last_entries AS (
    SELECT DISTINCT ON (time_entry_id) * FROM time_entries WHERE time_entry_id IS NOT NULL
    ORDER BY modified_date DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
), tipped AS (
    SELECT
        {business_id: restaurant_external_id, business_date: business_date,
            employee_id: nullif(server_id, '')} AS shift,
        count(*) AS bills, sum(total_amount::DECIMAL(22, 2) - amount - tax_amount) AS given
    FROM last_checks c JOIN last_orders o USING (order_id)
    WHERE NOT o.deleted AND NOT o.created_in_test_mode AND o.void_date IS NULL
        AND c.voided IS NOT TRUE AND c.deleted IS NOT TRUE
    GROUP BY ALL
), worked AS (
    SELECT
        {business_id: restaurant_external_id, business_date: business_date,
            employee_id: nullif(employee_id, '')} AS shift,
        count(*) AS punches,
        coalesce(sum(non_cash_tips), 0) + coalesce(sum(declared_cash_tips), 0) AS noted
    FROM last_entries WHERE NOT deleted GROUP BY ALL
)
SELECT
    unnest(shift), coalesce(bills, 0) AS check_count, coalesce(punches, 0) AS entry_count,
    coalesce(given, 0) AS check_tips, coalesce(noted, 0) AS recorded_tips,
    coalesce(given, 0) - coalesce(noted, 0) AS difference
FROM tipped FULL JOIN worked USING (shift)
