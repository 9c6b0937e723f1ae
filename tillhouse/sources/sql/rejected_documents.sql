-- The scanned documents that cannot be loaded, without the free-text reason.
-- depends_on: sent_documents, unfit_documents
SELECT feed, batch_id, page, position, location_id, extract_date, guid
FROM sent_documents SEMI JOIN unfit_documents USING (feed, response_id, position)
WHERE scanned
