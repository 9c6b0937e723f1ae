-- Each batch of each feed: whether its newest attempt is complete, and what it brought.
-- depends_on: feed_responses, sent_documents, rejected_documents
WITH newest AS (
    SELECT
        *,
        if(feed = 'orders', min(page) FILTER (len(records) = 0)
            OVER (PARTITION BY feed, batch_id, attempt), 1) AS last_page
    FROM feed_responses QUALIFY attempt = max(attempt) OVER (PARTITION BY feed, batch_id)
)
SELECT
    feed, batch_id, location_id, extract_date, attempt,
    count(records) FILTER (page BETWEEN 1 AND last_page) IS DISTINCT FROM max(last_page) AS failed,
    (
        SELECT count(*) FROM sent_documents d
        WHERE d.scanned AND d.feed = newest.feed AND d.batch_id = newest.batch_id
    ) AS document_count,
    (
        SELECT count(*) FROM rejected_documents r
        WHERE r.feed = newest.feed AND r.batch_id = newest.batch_id
    ) AS refused_count
FROM newest GROUP BY 1, 2, 3, 4, 5
