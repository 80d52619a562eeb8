SELECT coalesce(department, '') AS department, coalesce(ip_address, '') AS ip_address,
       count(*) AS calls,
       count(*) FILTER (status_code IN (401, 403)) AS denied_calls,
       count(DISTINCT user_id) FILTER (user_id <> '') AS distinct_users,
       min(call_time) AS first_seen, max(call_time) AS last_seen
FROM {{clean_calls}} c
LEFT JOIN directory_objects u ON u.object_type = 'user' AND u.id = nullif(c.user_id, '')
GROUP BY 1, 2
