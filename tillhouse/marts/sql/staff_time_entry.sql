-- Live time entries without exact copies, with a holiday flag.
-- depends_on: live_time_entries
SELECT DISTINCT
    * EXCLUDE (business_id, business_name, business_address, business_type),
    EXISTS (FROM us_holidays WHERE holiday_date = time_entry_date) AS is_holiday,
    business_id, business_name, business_address, business_type
FROM live_time_entries
