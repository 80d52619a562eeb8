WITH calls AS (
    SELECT *, CASE WHEN regexp_matches(request_uri, '(?i)^[^?]*/auditLogs') THEN '/auditLogs'
                   WHEN regexp_matches(request_uri, '(?i)^[^?]*/directoryRoles')
                       THEN '/directoryRoles'
                   WHEN regexp_matches(request_uri, '(?i)^[^?]*/security') THEN '/security'
              END AS area
    FROM {{clean_calls}}
)
SELECT app_id, area, display_name, a.id IS NULL AS unregistered, count(*) AS calls,
       count(*) FILTER (status_code < 400) AS granted_calls,
       count(DISTINCT user_id) FILTER (user_id <> '') AS distinct_users,
       min(call_time) AS first_call, max(call_time) AS last_call
FROM calls LEFT JOIN {{applications}} a USING (app_id)
WHERE area IS NOT NULL
GROUP BY ALL
