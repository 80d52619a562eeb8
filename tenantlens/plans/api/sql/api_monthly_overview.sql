WITH calls AS (
    SELECT date_trunc('month', call_date)::DATE AS month_start, call_date, app_id, is_error,
           coalesce(endpoint, '') AS endpoint, coalesce(display_name, '') AS app_name
    FROM {{clean_calls}} c LEFT JOIN {{applications}} a USING (app_id)
), months AS (
    SELECT month_start, count(*) AS n, count(DISTINCT call_date) AS days,
           count(DISTINCT app_id) AS apps, count(DISTINCT app_id) FILTER (is_error) AS failing
    FROM calls GROUP BY month_start
)
SELECT m.month_start, m.n AS calls, (m.n - p.n) / p.n AS mom_change, m.n / m.days AS calls_per_day,
       m.apps AS distinct_apps, m.failing AS apps_with_errors,
       m.failing / m.apps AS error_app_share,
       (SELECT app_name FROM calls c WHERE c.month_start = m.month_start
        GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1) AS top_app,
       (SELECT endpoint FROM calls c WHERE c.month_start = m.month_start
        GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1) AS top_endpoint
FROM months m LEFT JOIN months p ON p.month_start = m.month_start - INTERVAL 1 MONTH
