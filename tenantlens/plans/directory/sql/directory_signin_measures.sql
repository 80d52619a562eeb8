SELECT (SELECT count(*) FROM directory_objects WHERE object_type = 'user') AS total_users,
       (SELECT count(*) FROM directory_objects WHERE object_type = 'user' AND account_enabled)
           AS active_users,
       (SELECT count(*) FROM directory_objects WHERE object_type = 'servicePrincipal')
           AS service_principals,
       count(*) AS signins,
       count(*) FILTER (is_interactive) AS interactive_signins,
       count(*) FILTER (is_interactive IS NOT TRUE) AS non_interactive_signins,
       count(DISTINCT app_id) AS distinct_apps
FROM {{signins_silver}}
WHERE created_at >= TIMESTAMP '2026-03-25'
