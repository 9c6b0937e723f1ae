-- Pairs of one employee's current time entries that overlap.
WITH newest AS (
    SELECT DISTINCT ON (time_entry_id) * FROM time_entries WHERE time_entry_id IS NOT NULL
    ORDER BY modified_date DESC, deleted DESC, out_date DESC, in_date DESC, employee_id DESC,
        restaurant_external_id DESC
), worked AS (
    FROM newest WHERE NOT deleted AND employee_id != '' AND in_date < out_date
)
SELECT
    a.time_entry_id AS first_entry_id, b.time_entry_id AS second_entry_id, employee_id,
    floor(epoch(least(a.out_date, b.out_date) - greatest(a.in_date, b.in_date)))::BIGINT
        AS overlap_seconds,
    a.restaurant_external_id = b.restaurant_external_id AS same_business
FROM worked a JOIN worked b USING (employee_id)
WHERE a.time_entry_id < b.time_entry_id AND a.in_date < b.out_date AND b.in_date < a.out_date
