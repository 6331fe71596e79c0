WITH views AS (
    SELECT * FROM shop_actions WHERE kind = 'view' AND user_id IS NOT NULL AND item_id IS NOT NULL
),
days AS (
    SELECT DISTINCT user_id, acted_at::DATE AS day, item_id FROM views
),
neighbours AS (
    SELECT
        a.item_id,
        b.item_id AS neighbour_id,
        count(*) AS n_together,
        row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id)::INTEGER AS rank_no
    FROM days a JOIN days b ON a.user_id = b.user_id AND a.day = b.day AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id
)
SELECT * FROM neighbours WHERE rank_no <= 10
