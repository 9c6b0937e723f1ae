-- Each employee's monthly sales, hours and wages, ranked within the location.
-- depends_on: tickets, staff_time_entry
WITH served AS (
    SELECT
        business_id, date_trunc('month', opened_date)::DATE AS month,
        employee_server_id AS employee_id,
        count(DISTINCT ticket_id) AS served_orders, sum(total_amount) AS sales
    FROM tickets GROUP BY ALL
), worked AS (
    SELECT
        business_id, date_trunc('month', time_entry_date)::DATE AS month, staff_id AS employee_id,
        sum(total_hours) AS hours_worked, sum(total_wages) AS wages
    FROM staff_time_entry GROUP BY ALL
)
SELECT
    business_id, month, employee_id, coalesce(served_orders, 0) AS order_count,
    coalesce(sales, 0) AS sales_amount, coalesce(hours_worked, 0) AS total_hours,
    coalesce(wages, 0) AS total_wages,
    if(hours_worked > 0, sales_amount / hours_worked, NULL) AS sales_per_hour,
    (rank() OVER (PARTITION BY business_id, month ORDER BY sales_amount DESC))::INT AS sales_rank
FROM served FULL JOIN worked USING (business_id, month, employee_id)
WHERE month IS NOT NULL AND employee_id != ''
