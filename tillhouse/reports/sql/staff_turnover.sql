-- Headcount, starters, returners, leavers and movers per location and month.
-- depends_on: staff_time_entry
WITH worked AS (
    SELECT DISTINCT business_id, staff_id, date_trunc('month', time_entry_date)::DATE AS worked_in
    FROM staff_time_entry WHERE staff_id != '' AND time_entry_date IS NOT NULL
), standing AS (
    SELECT
        business_id, staff_id, month::DATE AS month,
        bool_or(worked_in = month) AS here_now,
        bool_or(worked_in = month - INTERVAL 1 MONTH) AS here_before,
        bool_or(worked_in < month) AS here_ever
    FROM worked, generate_series(DATE '2024-09-01', DATE '2025-10-01', INTERVAL 1 MONTH) AS m(month)
    GROUP BY ALL
)
SELECT
    business_id, month,
    count(*) FILTER (here_now) AS active_count,
    count(*) FILTER (here_now AND NOT here_ever) AS new_count,
    count(*) FILTER (here_now AND here_ever AND NOT here_before) AS returning_count,
    count(*) FILTER (here_before AND NOT here_now) AS left_count,
    count(*) FILTER (here_before AND NOT here_now AND anywhere) AS moved_count,
    left_count / nullif(count(*) FILTER (here_before), 0) AS turnover_rate
FROM (SELECT *, bool_or(here_now) OVER (PARTITION BY staff_id, month) AS anywhere FROM standing)
GROUP BY business_id, month
