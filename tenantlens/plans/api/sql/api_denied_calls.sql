SELECT app_id, coalesce(endpoint, '') AS endpoint, display_name,
       count(*) FILTER (status_code = 401) AS unauthorized,
       count(*) FILTER (status_code = 403) AS forbidden,
       (unauthorized + forbidden) / count(*) AS denied_share,
       count(DISTINCT user_id) FILTER (status_code IN (401, 403) AND user_id <> '') AS denied_users,
       max(call_time) FILTER (status_code IN (401, 403)) AS last_denied
FROM {{clean_calls}} c LEFT JOIN {{applications}} a USING (app_id)
GROUP BY 1, 2, 3
HAVING last_denied IS NOT NULL
