SELECT activity_time::DATE AS activity_date, category, activity_display_name,
       count(*) AS actions,
       count(*) FILTER (lower(result) <> 'success') AS not_successful,
       count(*) FILTER (initiated_by_user <> '') AS by_users,
       count(*) FILTER (initiated_by_app <> '') AS by_apps,
       count(DISTINCT lower(initiated_by_user)) FILTER (initiated_by_user <> '') AS distinct_users
FROM {{directory_audits_silver}}
WHERE activity_time IS NOT NULL
GROUP BY ALL
