-- Weekly revenue, orders and items per location and sales category.
-- depends_on: current_ticket_items
SELECT
    *,
    revenue / nullif(sum(revenue) OVER (PARTITION BY business_id, week_start), 0) AS revenue_share
FROM (
    SELECT
        business_id, date_trunc('week', business_date)::DATE AS week_start, sales_category_id,
        count(DISTINCT order_id) AS order_count, count(DISTINCT item_id) AS item_count,
        coalesce(sum(price), 0) AS revenue
    FROM current_ticket_items WHERE voided IS NOT TRUE AND business_date IS NOT NULL GROUP BY ALL
)
