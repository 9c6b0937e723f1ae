-- The records of loadable documents, with their scalars and the ids of the objects they link to.
-- depends_on: sent_records, unfit_documents
SELECT
    * EXCLUDE (node),
    map(json_keys(node), [
        if(json_type(node -> k) IN ('OBJECT', 'ARRAY'), NULL, node ->> k) FOR k IN json_keys(node)
    ]) AS scalars,
    map(json_keys(node), [(json_value(node -> k, '$.guid') ->> '$') FOR k IN json_keys(node)])
        AS linked_ids
FROM sent_records ANTI JOIN unfit_documents USING (feed, response_id, position)
