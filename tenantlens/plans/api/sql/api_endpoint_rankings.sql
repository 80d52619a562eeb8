SELECT *,
       rank() OVER (ORDER BY calls DESC) AS volume_rank,
       rank() OVER (ORDER BY error_rate DESC) AS error_rank,
       coalesce(p95_duration_ms > 2000, false) AS over_target
FROM (
    SELECT coalesce(endpoint, '') AS endpoint, count(*) AS calls,
           count(*) FILTER (is_error) AS errors, errors / calls AS error_rate,
           avg(duration_ms) AS avg_duration_ms,
           quantile_cont(duration_ms::DOUBLE, 0.95) AS p95_duration_ms
    FROM {{clean_calls}}
    GROUP BY 1
)
