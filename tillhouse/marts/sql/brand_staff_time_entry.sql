-- The brand's rows of staff_time_entry.
-- depends_on: staff_time_entry
SELECT * FROM staff_time_entry WHERE starts_with(lower(business_name), 'corner mart')
