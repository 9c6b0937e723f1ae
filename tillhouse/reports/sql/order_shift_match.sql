-- Each valid order with the time entry that its server was working.
-- depends_on: valid_orders, staff_time_entry
SELECT DISTINCT ON (ticket_id, o.business_id, employee_server_id, opened_date)
    ticket_id, o.business_id, employee_server_id, opened_date,
    staff_time_entry_id, clock_in, clock_out
FROM valid_orders o LEFT JOIN staff_time_entry e
    ON e.business_id = o.business_id AND staff_id = employee_server_id
    AND staff_time_entry_id IS NOT NULL AND opened_date BETWEEN clock_in AND clock_out
WHERE ticket_id IS NOT NULL AND opened_date IS NOT NULL AND employee_server_id != ''
ORDER BY clock_in DESC, clock_out DESC, staff_time_entry_id
