WITH register AS (
    SELECT lower(trim(unnest(string_split(body, chr(10))), ' ' || chr(9) || chr(13)))
    FROM landed_files WHERE source = 'portalRegister'
), renders AS (
    SELECT (time_data_retrieval + time_processing + time_rendering)::DOUBLE AS ms
    FROM report_executions WHERE item_action = 'Render'
)
SELECT 'portal_availability' AS indicator, avg(is_up::INT) AS value
FROM {{distinct_probes}} WHERE nullif(lower(url), '') IN (FROM register)
UNION ALL
SELECT 'render_p50_ms', quantile_cont(ms, 0.5) FROM renders
UNION ALL
SELECT 'render_p95_ms', quantile_cont(ms, 0.95) FROM renders
UNION ALL
SELECT 'refresh_failure_rate', avg(coalesce(lower(status) <> 'rssuccess', false)::INT)
FROM report_executions WHERE item_action = 'DataRefresh'
UNION ALL
SELECT 'subscription_failure_rate',
       1 - avg(regexp_matches(s.last_status, '(?i)^(Mail sent to|File written)')::INT)
FROM (SELECT unnest(subscriptions) AS s FROM report_catalog)
UNION ALL
SELECT 'ownerless_reports', count(*) FROM {{reports_without_owner}}
