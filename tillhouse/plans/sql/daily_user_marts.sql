-- Weekly sales after wages once both feeds are loaded, for the chain and for the brand.
-- depends_on: daily_run, loaded_time_entries
WITH worked AS (
    SELECT DISTINCT
        time_entry_id, employee_id, job_id, business_date, in_date, out_date, regular_hours,
        hourly_wage, restaurant_external_id AS business_id, restaurant_name AS business_name,
        restaurant_address
    FROM (FROM time_entries UNION ALL BY NAME FROM loaded_time_entries)
    WHERE NOT deleted AND (extract_date BETWEEN '2025-11-03' AND '2025-12-31') IS NOT FALSE
), days AS (
    SELECT business_id, business_name, business_date, ticket_count, total_ticket_amount AS sales
    FROM daily_run
    UNION ALL BY NAME
    SELECT
        business_id, business_name, business_date,
        regular_hours::DECIMAL(20, 4) * hourly_wage AS wages
    FROM worked
    WHERE business_name IS NOT NULL AND restaurant_address IS NOT NULL
        AND business_date BETWEEN '2024-09-01' AND '2025-12-31'
    UNION ALL BY NAME
    SELECT
        *,
        unnest(generate_series(DATE '2024-09-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE
            AS business_date
    FROM (SELECT DISTINCT business_id, business_name FROM worked)
), weeks AS (
    SELECT
        business_id, business_name, date_trunc('week', business_date)::DATE AS week_start,
        coalesce(sum(ticket_count), 0)::BIGINT AS ticket_count,
        coalesce(sum(sales), 0)::DECIMAL(22, 2) AS sales_amount,
        coalesce(sum(wages), 0)::DECIMAL(33, 6) AS total_wages
    FROM days GROUP BY ALL
)
SELECT
    unnest(if(starts_with(lower(business_name), 'corner mart'), ['all', 'brand'], ['all']))
        AS scope,
    *, sales_amount - total_wages AS margin, week_start + 6 < DATE '2025-12-31' AS week_ended
FROM weeks
