SELECT 'action_id' AS column_name, count(*) AS n_distinct FROM (SELECT DISTINCT action_id FROM shop_actions)
UNION ALL
SELECT 'user_id' AS column_name, count(*) AS n_distinct FROM (SELECT DISTINCT user_id FROM shop_actions)
UNION ALL
SELECT 'item_id' AS column_name, count(*) AS n_distinct FROM (SELECT DISTINCT item_id FROM shop_actions)
UNION ALL
SELECT 'order_id' AS column_name, count(*) AS n_distinct FROM (SELECT DISTINCT order_id FROM shop_actions)
