SELECT app_id, level,
       CASE level WHEN 'week' THEN date_trunc('week', call_date)
                  WHEN 'month' THEN date_trunc('month', call_date) END::DATE AS period_start,
       count(*) AS total_calls,
       count(*) FILTER (is_error) AS error_count,
       count(*) FILTER (epoch_us(time_received) - epoch_us(call_time) > 3600000000) AS late_calls,
       count(DISTINCT user_id) AS distinct_users,
       quantile_cont(duration_ms::DOUBLE, 0.5) AS p50_duration_ms,
       quantile_cont(duration_ms::DOUBLE, 0.95) AS p95_duration_ms
FROM {{clean_calls}}, (VALUES ('week'), ('month'), ('all')) levels(level)
GROUP BY 1, 2, 3
