WITH taps AS (
    SELECT *, (ntile(5) OVER (ORDER BY tap_id) - 1)::INTEGER AS fold FROM ad_taps
),
cells AS (
    SELECT tap_id, fold, attributed, feature, value
    FROM taps UNPIVOT INCLUDE NULLS (value FOR feature IN (ip, app, channel))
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
)
SELECT
    tap_id,
    fold,
    max((s + 20 * prior) / (n + 20)) FILTER (feature = 'ip') AS ip_rate,
    max((s + 20 * prior) / (n + 20)) FILTER (feature = 'app') AS app_rate,
    max((s + 20 * prior) / (n + 20)) FILTER (feature = 'channel') AS channel_rate
FROM evidence
GROUP BY tap_id, fold
