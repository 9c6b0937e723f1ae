-- Each employee's weekly hours, pay and tips from the latest version of each entry.
WITH newest AS (
    SELECT DISTINCT ON (time_entry_id) *, hourly_wage::DECIMAL(20, 2) AS wage
    FROM time_entries WHERE time_entry_id IS NOT NULL
    ORDER BY modified_date DESC, deleted DESC, business_date DESC, employee_id DESC,
        regular_hours DESC, overtime_hours DESC, hourly_wage DESC, non_cash_tips DESC,
        declared_cash_tips DESC
)
SELECT
    employee_id, date_trunc('week', business_date)::DATE AS week_start,
    count(*) AS entry_count, count(*) - count(wage) AS unpriced_entries,
    coalesce(sum(regular_hours), 0) AS regular_hours,
    coalesce(sum(overtime_hours), 0) AS overtime_hours,
    round(coalesce(sum(regular_hours * wage), 0), 2) AS regular_pay,
    round(coalesce(1.5 * sum(overtime_hours * wage), 0), 2) AS overtime_pay,
    coalesce(sum(non_cash_tips), 0) + coalesce(sum(declared_cash_tips), 0) AS tips
FROM newest WHERE NOT deleted AND business_date IS NOT NULL AND employee_id != ''
GROUP BY 1, 2
