SELECT coalesce(item_path, '') AS item_path, status, count(*) AS failures,
       count(DISTINCT time_start::DATE) AS days,
       count(DISTINCT lower(user_name)) FILTER (user_name <> '') AS users,
       min(time_start) AS first_failure, max(time_start) AS last_failure
FROM report_executions
WHERE lower(status) <> 'rssuccess'
GROUP BY 1, 2
HAVING days >= 3
