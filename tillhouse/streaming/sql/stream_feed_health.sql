-- Responses, errors, throttling, retries and volume per feed and hour.
-- depends_on: feed_responses
SELECT
    feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS response_count,
    count(*) FILTER (status != 200) AS error_count,
    count(*) FILTER (status = 429) AS throttled_count,
    count(*) FILTER (status = 200 AND records IS NULL) AS unreadable_count,
    count(*) FILTER (attempt > 1) AS retry_count,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM feed_responses GROUP BY ALL
