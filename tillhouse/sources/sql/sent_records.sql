-- Every document and every element of the arrays that are loaded from it, as `node`.
-- depends_on: sent_documents
WITH tops AS (
    SELECT
        * EXCLUDE (payload),
        CASE feed WHEN 'orders' THEN 'order' WHEN 'employees' THEN 'employee' ELSE 'time_entry' END
            AS entity,
        payload AS node,
        json_value(payload, '$.guid') ->> '$' AS document_id,
        NULL::VARCHAR AS parent_id
    FROM sent_documents
), bills AS (
    SELECT * REPLACE ('check' AS entity, unnest(node -> '$.checks[*]') AS node)
    FROM tops WHERE feed = 'orders'
)
SELECT * FROM tops
UNION ALL SELECT * FROM bills
UNION ALL SELECT * REPLACE (
    'selection' AS entity,
    unnest(node -> '$.selections[*]') AS node,
    json_value(bills.node, '$.guid') ->> '$' AS parent_id
) FROM bills
UNION ALL SELECT * REPLACE ('job' AS entity, unnest(node -> '$.jobReferences[*]') AS node)
FROM tops WHERE feed = 'employees'
