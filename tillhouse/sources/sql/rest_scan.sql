-- The documents of the unpaged feeds. The layout of `payload` is free.
-- depends_on: sent_documents
SELECT feed, batch_id, position, location_id, extract_date, guid, payload::VARCHAR AS payload
FROM sent_documents WHERE scanned AND feed != 'orders'
