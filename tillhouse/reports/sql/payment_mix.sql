-- Payments per location, day and type, from the newest loaded version of each order.
-- depends_on: accepted_records, sent_records
WITH newest AS (
    SELECT DISTINCT ON (document_id) * FROM accepted_records
    WHERE entity = 'order' AND document_id IS NOT NULL
    ORDER BY
        left(scalars['modifiedDate'], 19) DESC, fetched_at DESC, response_id DESC, position DESC
), paid AS (
    SELECT response_id, position, unnest(node -> '$.payments[*]') AS payment
    FROM sent_records WHERE entity = 'check'
), mix AS (
    SELECT
        location_id,
        (left(scalars['openedDate'], 19)::TIMESTAMP - to_hours(7))::DATE AS business_date,
        if(json_type(payment, '$.type') = 'VARCHAR', payment ->> 'type', NULL) AS payment_type,
        count(*) AS payment_count, count(DISTINCT document_id) AS order_count,
        coalesce(sum(try_cast(payment ->> 'amount' AS DECIMAL(12, 2)))
            FILTER (json_type(payment, '$.amount') != 'VARCHAR'), 0) AS paid_amount
    FROM newest JOIN paid USING (response_id, position)
    WHERE scalars['deleted'] = 'false' AND scalars['createdInTestMode'] = 'false'
        AND scalars['voidDate'] IS NULL AND scalars['openedDate'] IS NOT NULL
        AND json_type(payment) = 'OBJECT'
    GROUP BY ALL
)
SELECT
    *,
    paid_amount / nullif(sum(paid_amount) OVER (PARTITION BY location_id, business_date), 0)
        AS amount_share
FROM mix
