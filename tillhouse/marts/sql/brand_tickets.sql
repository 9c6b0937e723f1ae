-- The brand's rows of tickets.
-- depends_on: tickets
SELECT * FROM tickets WHERE starts_with(lower(business_name), 'corner mart')
