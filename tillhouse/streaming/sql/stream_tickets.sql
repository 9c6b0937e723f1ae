-- Once both streams are drained, the live table equals the batch mart.
-- depends_on: tickets
SELECT * FROM tickets
