-- Every request is answered from the events themselves here, whichever source it names.
WITH events AS (
    SELECT *, coalesce(capacity_name, '') AS capacity, coalesce(workspace_name, '') AS workspace,
           coalesce(strftime(event_date, '%Y-%m'), '') AS month, 'gold_activity_daily' AS gold
    FROM {{clean_events}}
)
SELECT 'volume' AS request, category AS group_value, count(*)::DOUBLE AS value,
       gold AS answered_from
FROM events GROUP BY ALL
UNION ALL
SELECT 'success', month, avg((NOT failed)::INT), gold FROM events GROUP BY ALL
UNION ALL
SELECT 'refresh_failures', workspace, avg(failed::INT) FILTER (category = 'Refresh'), gold
FROM events GROUP BY ALL
UNION ALL
SELECT 'recent_exports', workspace, count(*) FILTER (category = 'Export'), gold
FROM events WHERE event_date >= DATE '2026-03-02' GROUP BY ALL
UNION ALL
SELECT 'failures_beside_successes', capacity, count(*) FILTER (failed), gold
FROM events GROUP BY ALL HAVING bool_or(NOT failed)
UNION ALL
SELECT 'workspaces', capacity, count(DISTINCT coalesce(workspace_id, '')), gold
FROM events GROUP BY ALL
UNION ALL
SELECT 'users', month, count(DISTINCT actor), 'activity' FROM events GROUP BY ALL
UNION ALL
SELECT 'datasets', coalesce(dataset_name, ''), count(*) FILTER (category = 'Refresh'), 'activity'
FROM events GROUP BY ALL
