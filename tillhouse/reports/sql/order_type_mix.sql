-- Monthly tickets and sales per location, channel and daypart.
-- depends_on: tickets_by_daypart
SELECT
    *,
    total_amount / nullif(sum(total_amount) OVER (PARTITION BY business_id, month), 0)
        AS sales_share
FROM (
    SELECT
        business_id, date_trunc('month', opened_date)::DATE AS month,
        if(trim(order_type, ' ') != '', lower(trim(order_type, ' ')), 'unknown') AS channel,
        daypart, count(ticket_id) AS ticket_count, coalesce(sum(total_amount), 0) AS total_amount
    FROM tickets_by_daypart WHERE opened_date IS NOT NULL GROUP BY ALL
)
