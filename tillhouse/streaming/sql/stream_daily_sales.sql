-- Daily sales per location from the newest loadable version of each order.
-- depends_on: fit_records
WITH billed AS (
    SELECT
        response_id, position, count(*) AS bills,
        sum(scalars['totalAmount']::DECIMAL(12, 2)) AS amount
    FROM fit_records WHERE entity = 'check' GROUP BY ALL
), newest AS (
    SELECT DISTINCT ON (document_id) * FROM fit_records
    WHERE entity = 'order' AND document_id IS NOT NULL
    ORDER BY
        left(scalars['modifiedDate'], 19) DESC, fetched_at DESC, response_id DESC, position DESC
)
SELECT
    location_id, (left(scalars['openedDate'], 19)::TIMESTAMP - to_hours(7))::DATE AS business_date,
    count(*) AS order_count, coalesce(sum(bills), 0)::BIGINT AS check_count,
    coalesce(sum(amount), 0) AS total_amount
FROM newest LEFT JOIN billed USING (response_id, position)
WHERE scalars['deleted'] = 'false' AND scalars['createdInTestMode'] = 'false'
    AND scalars['voidDate'] IS NULL AND scalars['openedDate'] IS NOT NULL
GROUP BY ALL
