WITH endpoints AS (
    SELECT app_id, call_date, coalesce(endpoint, '') AS endpoint, count(*) AS n
    FROM {{clean_calls}} GROUP BY ALL
), days AS (
    SELECT app_id, call_date, sum(n)::BIGINT AS calls, max(n) AS top_endpoint_calls,
           first(endpoint ORDER BY n DESC, endpoint DESC) AS top_endpoint
    FROM endpoints GROUP BY ALL
), usual AS (
    SELECT app_id, sum(calls) AS total, count(*) AS active_days FROM days GROUP BY app_id
)
SELECT app_id, call_date, display_name, calls, total / active_days AS daily_average,
       (calls - daily_average) / daily_average AS anomaly_score, top_endpoint, top_endpoint_calls
FROM days JOIN usual USING (app_id) LEFT JOIN {{applications}} a USING (app_id)
WHERE calls * active_days > 3 * total
