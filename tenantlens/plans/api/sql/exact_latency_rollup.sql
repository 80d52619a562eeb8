-- The periods of the latency rollup, with all their durations in place of the estimates.
SELECT app_id, period, count(*) AS calls, max(duration_ms) AS max_ms,
       list(duration_ms ORDER BY duration_ms) AS durations
FROM (
    SELECT *, unnest([call_date::VARCHAR, strftime(call_date, '%Y-%m'), 'all']) AS period
    FROM {{clean_calls}} WHERE duration_ms IS NOT NULL
)
GROUP BY ALL
