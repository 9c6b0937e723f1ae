-- Each location's ten items with the most revenue per month.
-- depends_on: current_ticket_items
WITH sold AS (
    SELECT
        *,
        date_trunc('month', business_date)::DATE AS month,
        count(display_name) OVER (PARTITION BY business_id, month, item_id, display_name) AS uses
    FROM current_ticket_items
    WHERE voided IS NOT TRUE AND item_id IS NOT NULL AND business_date IS NOT NULL
), items AS (
    SELECT
        business_id, month, item_id,
        first(display_name ORDER BY uses DESC, display_name) AS item_name, count(*) AS line_count,
        coalesce(sum(quantity), 0) AS quantity, coalesce(sum(price), 0) AS revenue
    FROM sold GROUP BY ALL
)
SELECT
    business_id, month,
    (row_number() OVER (PARTITION BY business_id, month ORDER BY revenue DESC, item_id))::INT
        AS item_rank,
    * EXCLUDE (business_id, month)
FROM items QUALIFY item_rank <= 10
