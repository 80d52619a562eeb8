-- The daily gold figures, with all of a group's durations in place of the estimated percentile.
SELECT call_date, app_id, coalesce(endpoint, '') AS endpoint, endpoint_category,
       coalesce(http_method, '') AS http_method, count(*) AS total_calls,
       count(*) FILTER (is_error) AS error_count, avg(duration_ms) AS avg_duration_ms,
       list(duration_ms ORDER BY duration_ms) FILTER (duration_ms IS NOT NULL) AS durations,
       count(DISTINCT user_id) AS distinct_users
FROM {{clean_calls}}
GROUP BY 1, 2, 3, 4, 5
