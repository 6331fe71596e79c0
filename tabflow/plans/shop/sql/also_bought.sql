WITH baskets AS (
    SELECT DISTINCT order_id, item_id
    FROM shop_actions
    WHERE kind = 'buy' AND order_id IS NOT NULL AND item_id IS NOT NULL
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_baskets FROM baskets
)
SELECT
    a.item_id,
    b.item_id AS neighbour_id,
    count(*) AS n_together,
    count(*) / sqrt(a.n_baskets * b.n_baskets) AS cosine,
    row_number() OVER (
        PARTITION BY a.item_id ORDER BY count(*) * count(*) / b.n_baskets DESC, b.item_id
    )::INTEGER AS rank_no
FROM sized a JOIN sized b ON a.order_id = b.order_id AND a.item_id <> b.item_id
GROUP BY a.item_id, a.n_baskets, b.item_id, b.n_baskets
QUALIFY rank_no <= 10
