WITH usage AS (
    SELECT app_id, count(*) AS n, count(*) FILTER (is_error) AS failed, max(call_time) AS last_call,
           count(*) FILTER (call_date >= DATE '2026-03-02') AS recent
    FROM {{clean_calls}} WHERE app_id <> '' GROUP BY app_id
)
SELECT app_id, display_name, a.id IS NOT NULL AS registered,
       coalesce(n, 0) AS calls, coalesce(failed, 0) AS errors, failed / n AS error_rate, last_call,
       coalesce(recent, 0) AS calls_30d,
       registered AND calls_30d = 0 AS idle,
       coalesce(20 * failed > n, false) AS high_error_rate,
       coalesce(failed = n, false) AS only_errors
FROM usage FULL JOIN {{applications}} a USING (app_id)
