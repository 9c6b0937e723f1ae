-- Staff on the clock and orders opened per location and hour, from each employee's merged shifts.
-- depends_on: staff_time_entry, tickets
WITH shifts AS (
    SELECT DISTINCT
        business_id, staff_id,
        date_trunc('second', clock_in) AS since, date_trunc('second', clock_out) AS until
    FROM staff_time_entry
    WHERE staff_id != '' AND since < until AND clock_out <= clock_in + to_hours(24)
), edges AS (
    SELECT *, lead(edge) OVER (PARTITION BY business_id, staff_id ORDER BY edge) AS next_edge
    FROM (
        SELECT DISTINCT
            business_id, staff_id,
            unnest([since, until] || range(date_trunc('hour', since), until, to_hours(1))) AS edge
        FROM shifts
    )
), on_clock AS (
    SELECT
        business_id, date_trunc('hour', edge) AS hour_start, count(DISTINCT staff_id) AS people,
        sum(date_diff('second', edge, next_edge)) AS covered
    FROM edges e
    WHERE EXISTS (
        FROM shifts s WHERE s.business_id = e.business_id AND s.staff_id = e.staff_id
            AND s.since <= e.edge AND e.edge < s.until
    )
    GROUP BY ALL
), opened AS (
    SELECT
        business_id, date_trunc('hour', opened_date) AS hour_start,
        count(DISTINCT ticket_id) AS opened_orders, sum(total_amount) AS sales
    FROM tickets WHERE opened_date IS NOT NULL GROUP BY ALL
)
SELECT
    business_id, hour_start, coalesce(people, 0) AS staff_count,
    coalesce(covered, 0)::BIGINT AS staff_seconds, coalesce(opened_orders, 0) AS order_count,
    coalesce(sales, 0) AS sales_amount
FROM on_clock FULL JOIN opened USING (business_id, hour_start)
