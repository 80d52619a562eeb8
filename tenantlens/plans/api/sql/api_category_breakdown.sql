SELECT endpoint_category, count(*) AS calls, count(DISTINCT app_id) AS distinct_apps,
       avg(is_error::INT) AS error_rate, avg(duration_ms) AS avg_duration_ms,
       count(*) / (SELECT count(DISTINCT request_id) FROM api_calls) AS call_share
FROM {{clean_calls}}
GROUP BY endpoint_category
