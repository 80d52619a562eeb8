SELECT CASE WHEN a.id IS NULL THEN 'unknown'
            WHEN lower(a.app_owner_organization_id) = '00000000-0000-4000-8000-00000000c0de'
                THEN 'internal'
            ELSE 'external' END AS app_origin,
       coalesce(u.department, '') AS department, coalesce(e.category, '') AS category,
       isodow(call_date) >= 6 AS is_weekend,
       count(*) AS calls, avg(is_error::INT) AS error_rate, avg(duration_ms) AS avg_duration_ms,
       count(DISTINCT user_id) AS distinct_users
FROM {{clean_calls}} c
LEFT JOIN {{applications}} a ON a.app_id = c.app_id
LEFT JOIN directory_objects u ON u.object_type = 'user' AND u.id = nullif(c.user_id, '')
LEFT JOIN {{api_endpoint_dimension}} e ON e.endpoint = c.endpoint
GROUP BY 1, 2, 3, 4
