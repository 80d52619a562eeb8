WITH runs AS (
    SELECT unnest(['report', 'source']) AS scope,
           unnest([coalesce(item_path, ''), coalesce(source_path, '')]) AS path,
           (epoch_us(time_end) - epoch_us(time_start)) / 1000000 AS taken, request_type, status
    FROM report_executions WHERE item_action = 'DataRefresh'
)
SELECT scope, path, count(*) AS refreshes,
       quantile_cont(taken, 0.95) FILTER (taken >= 0) AS p95_seconds,
       count(*) FILTER (request_type = 'Scheduled') AS scheduled,
       count(*) FILTER (request_type = 'Scheduled' AND lower(status) <> 'rssuccess')
           AS scheduled_failures,
       scheduled_failures / nullif(scheduled, 0) AS failure_rate
FROM runs
GROUP BY scope, path
