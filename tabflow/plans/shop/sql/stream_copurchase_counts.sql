WITH baskets AS (
    SELECT DISTINCT order_id, item_id
    FROM shop_actions
    WHERE kind = 'buy' AND order_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_baskets
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id
