-- The brand's rows of ticket_items.
-- depends_on: ticket_items
SELECT * FROM ticket_items WHERE starts_with(lower(business_name), 'corner mart')
