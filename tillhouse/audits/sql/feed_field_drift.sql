-- Every field name and JSON type that the feeds have sent.
-- depends_on: sent_records
WITH fields AS (
    SELECT entity, extract_date, unnest(json_keys(node)) AS field_name,
        unnest(json_type(node, '$.*')) AS sent_as
    FROM sent_records WHERE entity != 'job' AND json_type(node) = 'OBJECT'
)
SELECT
    entity AS level,
    field_name,
    CASE
        WHEN sent_as IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN sent_as = 'VARCHAR' THEN 'string'
        ELSE lower(sent_as)
    END AS json_type,
    count(*) AS occurrences, min(extract_date) AS first_seen, max(extract_date) AS last_seen
FROM fields GROUP BY ALL
