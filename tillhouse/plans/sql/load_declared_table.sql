-- The breaks of the loaded time entries, as the example load spec declares them.
-- depends_on: loaded_time_entries, sent_documents
WITH sent AS (
    SELECT
        batch_id, position,
        generate_subscripts(payload -> '$.breaks[*]', 1)::INT AS break_number,
        unnest(payload -> '$.breaks[*]') AS pause
    FROM sent_documents WHERE feed = 'time_entries' AND scanned
), timed AS (
    SELECT *, [
        if(regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?')
            AND written[12:13] != '24', try_cast(left(written, 19) AS TIMESTAMP), NULL)
        FOR written IN [pause ->> 'inDate', pause ->> 'outDate']
    ] AS punches
    FROM sent WHERE json_type(pause) = 'OBJECT'
)
SELECT
    batch_id, position, break_number, time_entry_id, employee_id, restaurant_external_id,
    if(json_type(pause, '$.paid') = 'BOOLEAN', (pause ->> 'paid') = 'true', NULL) AS is_paid,
    punches[1] AS break_start, punches[2] AS break_end
FROM timed JOIN loaded_time_entries USING (batch_id, position)
