-- The first and last day with a live time entry.
SELECT min(business_date) AS first_date, max(business_date) AS last_date
FROM time_entries WHERE NOT deleted
