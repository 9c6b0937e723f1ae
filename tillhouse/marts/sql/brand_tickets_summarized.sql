-- The brand's rows of tickets_summarized.
-- depends_on: tickets_summarized
SELECT * FROM tickets_summarized WHERE starts_with(lower(business_name), 'corner mart')
