-- Tickets with the meal they were opened at.
-- depends_on: tickets
SELECT
    *,
    CASE
        WHEN opened_date::TIME BETWEEN '11:00' AND '14:00' THEN 'lunch'
        WHEN opened_date::TIME BETWEEN '17:00' AND '22:00' THEN 'dinner'
        ELSE 'other'
    END AS daypart
FROM tickets
