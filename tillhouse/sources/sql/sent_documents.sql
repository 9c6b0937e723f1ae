-- Every document of every usable response. `scanned` marks those of complete, newest attempts.
-- depends_on: feed_responses
WITH ended AS (
    SELECT
        *,
        attempt = max(attempt) OVER (PARTITION BY feed, batch_id) AS is_newest,
        if(feed = 'orders', min(page) FILTER (len(records) = 0) OVER one_try, 1) AS last_page
    FROM feed_responses
    WINDOW one_try AS (PARTITION BY feed, batch_id, attempt)
), assessed AS (
    SELECT
        *,
        count(records) FILTER (page BETWEEN 1 AND last_page)
            OVER (PARTITION BY feed, batch_id, attempt) AS usable_pages
    FROM ended
), elements AS (
    SELECT
        feed, response_id, batch_id, page, location_id, extract_date, fetched_at,
        is_newest AND usable_pages = last_page AND page BETWEEN 1 AND last_page AS scanned,
        generate_subscripts(records, 1)::INT AS position,
        unnest(records) AS payload
    FROM assessed
)
SELECT *, if(json_type(payload, '$.guid') = 'VARCHAR', payload ->> 'guid', NULL) AS guid
FROM elements
