WITH events AS (
    SELECT coalesce(workspace_id, '') AS w, coalesce(capacity_id, '') AS c, actor
    FROM {{clean_events}}
)
SELECT CASE WHEN w IS NOT NULL AND c IS NOT NULL THEN 'cell'
            WHEN w IS NOT NULL THEN 'workspace'
            WHEN c IS NOT NULL THEN 'capacity'
            ELSE 'total' END AS level,
       coalesce(w, '') AS workspace_id, coalesce(c, '') AS capacity_id,
       count(*) AS events, count(DISTINCT actor) AS distinct_users,
       count(*) / (SELECT nullif(count(*), 0) FROM events) AS event_share
FROM events
GROUP BY CUBE (w, c)
