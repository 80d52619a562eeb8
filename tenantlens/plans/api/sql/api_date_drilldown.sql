WITH calls AS (
    SELECT *, year(call_date)::VARCHAR AS y, y || '-Q' || quarter(call_date) AS q,
           strftime(call_date, '%Y-%m') AS m, call_date::VARCHAR AS d
    FROM {{clean_calls}}
), levels AS (
    SELECT unnest(['all', 'year', 'quarter', 'month', 'day']) AS level,
           unnest(['all', y, q, m, d]) AS period,
           unnest([NULL, 'all', y, q, m]) AS parent_period,
           is_error, user_id, app_id
    FROM calls
)
SELECT level, period, parent_period, count(*) AS calls, count(*) FILTER (is_error) AS errors,
       count(DISTINCT user_id) AS distinct_users, count(DISTINCT app_id) AS distinct_apps
FROM levels
GROUP BY ALL
