SELECT tap_id,
       count(*) OVER (PARTITION BY ip) AS ip_taps,
       count(DISTINCT app) OVER (PARTITION BY ip) AS ip_apps,
       count(*) OVER (
           PARTITION BY ip ORDER BY tapped_at RANGE BETWEEN INTERVAL 3600 SECONDS PRECEDING AND CURRENT ROW
       ) AS ip_taps_past_hour,
       (epoch_us(tapped_at) - epoch_us(lag(tapped_at) OVER series)) // 1000000 AS secs_since_previous,
       (epoch_us(lead(tapped_at) OVER series) - epoch_us(tapped_at)) // 1000000 AS secs_to_next
FROM ad_taps
WINDOW series AS (PARTITION BY ip, app, device, os ORDER BY tapped_at, tap_id)
