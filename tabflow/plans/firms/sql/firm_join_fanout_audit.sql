WITH lists AS (
    SELECT 'train' AS source_set, eid FROM firm_train
    UNION ALL
    SELECT 'eval', eid FROM firm_eval
),
matched AS (
    SELECT source_set, (SELECT count(*) FROM firm_base b WHERE b.eid = l.eid) AS matches FROM lists l
)
SELECT
    source_set,
    count(matches) AS n_rows,
    coalesce(sum(if(matches = 0, 1, matches)), 0)::BIGINT AS n_joined,
    count(*) FILTER (matches = 0) AS n_unmatched,
    count(*) FILTER (matches > 1) AS n_multiplied,
    coalesce(max(matches), 0) AS max_matches
FROM (VALUES ('train'), ('eval')) sets (source_set) LEFT JOIN matched USING (source_set)
GROUP BY source_set
