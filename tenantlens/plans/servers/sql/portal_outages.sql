WITH probes AS {{distinct_probes}}
SELECT down.url, min(down.fetched_at) AS started_at, up.fetched_at AS recovered_at,
       count(*) AS down_probes,
       (epoch_us(coalesce(up.fetched_at, max(down.fetched_at))) - epoch_us(started_at)) / 1000000
           AS duration_seconds
FROM (FROM probes WHERE NOT is_up) down
ASOF LEFT JOIN (FROM probes WHERE is_up) up ON up.url = down.url AND down.fetched_at < up.fetched_at
GROUP BY down.url, up.fetched_at
HAVING duration_seconds > 120
