-- Pairs of items that share at least three orders, with their lift.
-- depends_on: basket_items
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS item_orders FROM basket_items)
SELECT
    *,
    pair_orders * (SELECT count(DISTINCT order_id) FROM counted) / (orders_a * orders_b) AS lift
FROM (
    SELECT
        a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_orders,
        a.item_orders AS orders_a, b.item_orders AS orders_b
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.item_id < b.item_id
    GROUP BY ALL HAVING count(*) >= 3
)
