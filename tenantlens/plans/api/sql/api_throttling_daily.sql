SELECT app_id, call_date, count(*) AS calls,
       count(*) FILTER (status_code = 429) AS throttled_calls,
       throttled_calls / calls AS throttled_share,
       min(call_time) FILTER (status_code = 429) AS first_throttled,
       max(call_time) FILTER (status_code = 429) AS last_throttled
FROM {{clean_calls}}
GROUP BY app_id, call_date
HAVING throttled_calls > 0
