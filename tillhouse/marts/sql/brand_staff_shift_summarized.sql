-- The brand's rows of staff_shift_summarized.
-- depends_on: staff_shift_summarized
SELECT * FROM staff_shift_summarized WHERE starts_with(lower(business_name), 'corner mart')
