-- The documents of the order feed. The layout of `payload` is free.
-- depends_on: sent_documents
SELECT batch_id, page, position, location_id, extract_date, guid, payload::VARCHAR AS payload
FROM sent_documents WHERE scanned AND feed = 'orders'
