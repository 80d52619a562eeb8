WITH clicks AS (
    SELECT date_trunc('week', time_start)::DATE AS week_start, lower(user_name) AS user_name,
           nullif(item_path, '') AS report,
           count(*) OVER (PARTITION BY lower(user_name), date_trunc('hour', time_start)) AS in_hour
    FROM report_executions
    WHERE item_action = 'DataRefresh' AND request_type = 'Interactive' AND user_name <> ''
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, user_name) AS position,
       user_name, count(*) AS refreshes, count(DISTINCT report) AS reports,
       max(in_hour) AS peak_per_hour
FROM clicks
GROUP BY week_start, user_name
QUALIFY position <= 10
