SELECT call_date, app_id, count(*) AS total_calls,
       count(*) FILTER (is_error) AS error_count,
       count(*) FILTER (epoch_us(time_received) - epoch_us(call_time) > 3600000000) AS late_calls,
       count(DISTINCT user_id) AS distinct_users,
       quantile_cont(duration_ms::DOUBLE, 0.95) AS p95_duration_ms
FROM {{clean_calls}}
GROUP BY ALL
