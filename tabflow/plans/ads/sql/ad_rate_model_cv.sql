WITH taps AS (
    SELECT *, (ntile(5) OVER (ORDER BY tap_id) - 1)::INTEGER AS fold FROM ad_taps
),
cells AS (
    SELECT tap_id, fold, attributed, feature, value
    FROM taps UNPIVOT INCLUDE NULLS (value FOR feature IN (ip, app, device, os, channel))
),
counts AS (
    SELECT feature, value, fold, count(*) AS n, sum(attributed) AS s FROM cells GROUP BY feature, value, fold
),
priors AS (
    SELECT f.fold, sum(attributed) / count(*) AS prior
    FROM range(5) f (fold) JOIN taps t ON t.fold <> f.fold
    GROUP BY f.fold
),
evidence AS (
    SELECT tap_id, c.fold, attributed, c.feature, prior, coalesce(sum(n), 0) AS n, coalesce(sum(s), 0) AS s
    FROM cells c
    LEFT JOIN priors p ON p.fold = c.fold
    LEFT JOIN counts e ON e.feature = c.feature AND e.value IS NOT DISTINCT FROM c.value AND e.fold <> c.fold
    GROUP BY tap_id, c.fold, attributed, c.feature, prior
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature, fold ORDER BY score)
            + (count(*) OVER (PARTITION BY feature, fold, score) - 1) / 2 AS midrank
    FROM (SELECT *, if(n = 0, prior, s / n) AS score FROM evidence)
),
sums AS (
    SELECT
        feature, fold,
        count(*) FILTER (attributed = 1) AS n_pos,
        count(*) FILTER (attributed = 0) AS n_neg,
        (sum(midrank * attributed) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM ranked
    GROUP BY feature, fold
)
SELECT
    feature,
    fold,
    n_pos + n_neg AS n_rows,
    n_pos,
    auc,
    avg(auc) OVER (PARTITION BY feature) AS mean_auc,
    stddev_pop(auc) OVER (PARTITION BY feature) AS std_auc
FROM sums
