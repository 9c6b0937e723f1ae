-- Every modifier of the accepted order documents, with the price of its subtree.
-- depends_on: sent_documents, unfit_documents
WITH RECURSIVE nodes AS (
    SELECT batch_id, page, position, []::BIGINT[] AS steps, NULL::JSON AS line_id, payload AS node
    FROM sent_documents ANTI JOIN unfit_documents USING (feed, response_id, position)
    WHERE scanned AND feed = 'orders'
    UNION ALL
    SELECT
        batch_id, page, position, list_append(steps, generate_subscripts(children, 1)),
        if(len(steps) = 2, node -> 'guid', line_id), unnest(children)
    FROM (
        SELECT
            *,
            CASE len(steps)
                WHEN 0 THEN node -> '$.checks[*]'
                WHEN 1 THEN node -> '$.selections[*]'
                ELSE node -> '$.modifiers[*]'
            END AS children
        FROM nodes
    )
), modifiers AS (
    SELECT
        batch_id, page, position, array_to_string(steps, '.') AS path,
        len(steps)::INT - 2 AS depth,
        if(json_type(line_id) = 'VARCHAR', line_id ->> '$', NULL) AS selection_id,
        if(json_type(node, '$.guid') = 'VARCHAR', node ->> 'guid', NULL) AS modifier_id,
        if(json_type(node, '$.displayName') = 'VARCHAR', node ->> 'displayName', NULL)
            AS display_name,
        if(json_type(node, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(node ->> 'price' AS DECIMAL(12, 2)), NULL) AS price
    FROM nodes WHERE len(steps) > 2 AND json_type(node) = 'OBJECT'
)
SELECT m.*, coalesce(sum(below.price), 0) AS subtree_price
FROM modifiers m JOIN modifiers below USING (batch_id, page, position)
WHERE starts_with(below.path || '.', m.path || '.')
GROUP BY ALL
