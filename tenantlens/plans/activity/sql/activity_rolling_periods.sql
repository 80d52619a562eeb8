SELECT coalesce(capacity_id, '') AS capacity_id, count(*) AS archive_events,
       count(DISTINCT actor) AS archive_users,
       count(DISTINCT coalesce(operation, '')) AS operations,
       count(*) FILTER (event_date >= DATE '2026-04-01' - 7) AS events_7d,
       count(*) FILTER (event_date >= DATE '2026-04-01' - 30) AS events_30d,
       count(*) FILTER (event_date >= DATE '2026-04-01' - 90) AS events_90d,
       count(DISTINCT actor) FILTER (event_date >= DATE '2026-04-01' - 7) AS users_7d
FROM {{clean_events}}
GROUP BY 1
