-- Item sets on at least five orders and one order in 500, grown one item at a time.
-- depends_on: basket_items
WITH RECURSIVE frequent_items AS (
    SELECT
        item_id, list(order_id) AS holders,
        (SELECT count(DISTINCT order_id) FROM basket_items) AS all_orders
    FROM basket_items GROUP BY item_id HAVING count(*) >= 5
), item_sets AS (
    SELECT [item_id] AS items, holders, all_orders FROM frequent_items
    WHERE len(holders) * 500 >= all_orders
    UNION ALL
    SELECT list_append(items, item_id), list_intersect(s.holders, i.holders) AS common, s.all_orders
    FROM item_sets s JOIN frequent_items i
        ON i.item_id > s.items[-1] AND len(i.holders) * 500 >= i.all_orders
    WHERE len(common) >= greatest(5, s.all_orders / 500)
)
SELECT
    array_to_string(items, ',') AS item_ids, len(items)::INT AS item_count,
    len(holders) AS basket_count, len(holders) / all_orders AS support
FROM item_sets WHERE len(items) > 1
