-- The problems of the labor mart's rows, per business and entry id.
-- depends_on: staff_time_entry
WITH tested AS (
    SELECT
        business_id,
        staff_time_entry_id,
        clock_in IS NULL OR clock_out IS NULL AS missing_punch,
        clock_out < clock_in AS out_before_in,
        total_hours < 0 AS negative_hours,
        total_wages IS NULL AS no_wages,
        coalesce(staff_id, '') = '' AS no_staff,
        time_entry_date IS NULL AS no_date,
        worked_morning_shift AND worked_evening_shift AS both_shifts,
        total_hours >= 1 AND NOT (worked_morning_shift OR worked_evening_shift) AS no_shift
    FROM staff_time_entry
)
SELECT business_id, staff_time_entry_id, problem, count(*) AS row_count
FROM (
    UNPIVOT tested ON COLUMNS(* EXCLUDE (business_id, staff_time_entry_id))
    INTO NAME problem VALUE applies
)
WHERE applies GROUP BY ALL
