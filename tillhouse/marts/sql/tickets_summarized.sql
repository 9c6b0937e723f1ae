-- Sales of every business for every day from the first summary day to the run date.
-- depends_on: tickets
WITH grid AS (
    SELECT
        unnest(generate_series(DATE '2024-09-01', DATE '2025-11-03', INTERVAL 1 DAY))::DATE
            AS business_date,
        *
    FROM (SELECT DISTINCT business_id, business_name, business_address, business_type FROM tickets)
)
SELECT
    grid.*,
    count(ticket_id) AS ticket_count,
    count(*) FILTER (opened_date::TIME BETWEEN '11:00' AND '14:00') AS lunch_ticket_count,
    count(*) FILTER (opened_date::TIME BETWEEN '17:00' AND '22:00') AS dinner_ticket_count,
    coalesce(avg(total_amount), 0) AS avg_ticket_amount,
    coalesce(sum(total_amount), 0) AS total_ticket_amount,
    coalesce(min(total_amount), 0) AS min_ticket_amount,
    coalesce(max(total_amount), 0) AS max_ticket_amount,
    EXISTS (FROM us_holidays WHERE holiday_date = grid.business_date) AS is_holiday
FROM grid NATURAL LEFT JOIN (SELECT *, opened_date::DATE AS business_date FROM tickets)
GROUP BY 1, 2, 3, 4, 5
