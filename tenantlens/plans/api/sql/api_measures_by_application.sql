SELECT app_id, display_name, count(*) AS calls,
       count(*) FILTER (user_id = '') AS app_only_calls,
       count(*) FILTER (user_id <> '') AS delegated_calls,
       count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT coalesce(endpoint, '')) AS distinct_endpoints,
       avg(duration_ms) AS avg_duration_ms,
       max(duration_ms)::BIGINT AS max_duration_ms,
       sum(duration_ms)::BIGINT AS total_duration_ms,
       quantile_cont(duration_ms::DOUBLE, 0.95) AS p95_duration_ms,
       count(*) FILTER (is_error) AS errors,
       count(*) FILTER (status_code BETWEEN 400 AND 499) AS errors_4xx,
       count(*) FILTER (status_code >= 500) AS errors_5xx,
       count(*) FILTER (status_code = 401) AS unauthorized,
       count(*) FILTER (status_code = 403) AS forbidden,
       count(*) FILTER (is_write) AS write_calls,
       errors / calls AS error_rate,
       write_calls / calls AS write_rate
FROM {{clean_calls}} c LEFT JOIN {{applications}} a USING (app_id)
GROUP BY app_id, display_name
