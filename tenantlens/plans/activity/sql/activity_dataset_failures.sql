SELECT dataset_id, date_trunc('week', created_at)::DATE AS week_start, count(*) AS events,
       count(*) FILTER (failed) AS failures,
       count(*) FILTER (operation LIKE '%Refresh%') AS refreshes,
       count(*) FILTER (operation LIKE '%Refresh%' AND failed) AS failed_refreshes,
       failed_refreshes / nullif(refreshes, 0) AS refresh_failure_rate,
       max(created_at) FILTER (failed) AS last_failure,
       first(operation ORDER BY created_at DESC, row_id DESC) FILTER (failed)
           AS last_failed_operation
FROM {{clean_events}}
WHERE dataset_id <> '' AND created_at IS NOT NULL
GROUP BY 1, 2
HAVING failures > 0
