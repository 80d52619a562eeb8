WITH events AS (SELECT *, coalesce(workspace_id, '') AS workspace FROM {{clean_events}})
SELECT grouping(workspace) = 1 AS is_total, coalesce(workspace, '') AS workspace_id,
       count(*) AS events,
       count(DISTINCT actor) AS distinct_users,
       count(DISTINCT coalesce(workspace_id, '')) AS workspaces,
       count(DISTINCT coalesce(dataset_id, '')) AS datasets_used,
       count(DISTINCT coalesce(report_id, '')) FILTER (category = 'Consultation') AS reports_viewed,
       count(*) FILTER (category LIKE 'API %') AS api_events,
       count(*) FILTER (category = 'Refresh') AS refreshes,
       count(*) FILTER (category = 'Export') AS exports,
       count(*) FILTER (category = 'Consultation') AS consultations,
       count(*) FILTER (failed) AS failures,
       avg((NOT failed)::INT) AS success_rate,
       avg(failed::INT) FILTER (category = 'Refresh') AS refresh_failure_rate
FROM events
GROUP BY ROLLUP (workspace)
