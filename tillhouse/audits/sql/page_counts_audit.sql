-- The records on each order page, with a running total per attempt.
-- depends_on: feed_responses
SELECT
    batch_id, attempt, page, status, len(records) AS record_count,
    coalesce(sum(len(records)) OVER (PARTITION BY batch_id, attempt ORDER BY page), 0)::BIGINT
        AS running_total
FROM feed_responses WHERE feed = 'orders'
