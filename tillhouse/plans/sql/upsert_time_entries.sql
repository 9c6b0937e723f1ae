-- The latest version of each time entry, stored or newly loaded, unless that version is deleted.
-- depends_on: load_time_entries
SELECT * FROM (
    SELECT DISTINCT ON (time_entry_id) *
    FROM (FROM time_entries UNION ALL FROM load_time_entries)
    WHERE time_entry_id IS NOT NULL
    ORDER BY modified_date DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST
)
WHERE NOT deleted
