WITH calls AS (
    SELECT date_trunc('month', call_date)::DATE AS month_start, call_date, is_write,
           upper(coalesce(http_method, '')) AS http_method, coalesce(status_code, 0) AS status_code
    FROM {{clean_calls}}
), selections AS (
    SELECT month_start, http_method, status_code, count(*) AS calls,
           count(*) / count(DISTINCT call_date) AS calls_per_day
    FROM calls GROUP BY ALL
), any_status AS (
    SELECT month_start, http_method, count(*) FILTER (status_code >= 400) AS errors,
           count(*) FILTER (status_code BETWEEN 400 AND 499) AS errors_4xx,
           count(*) FILTER (status_code >= 500) AS errors_5xx,
           count(*) FILTER (status_code = 401) AS unauthorized,
           count(*) FILTER (status_code = 403) AS forbidden
    FROM calls GROUP BY ALL
), any_method AS (
    SELECT month_start, status_code, count(*) FILTER (is_write) AS write_calls
    FROM calls GROUP BY ALL
)
SELECT month_start, http_method, status_code, calls, errors, errors_4xx, errors_5xx, unauthorized,
       forbidden, write_calls, errors / calls AS error_rate, write_calls / calls AS write_rate,
       calls_per_day, (calls - calls_per_day) / calls_per_day AS anomaly_score
FROM selections
JOIN any_status USING (month_start, http_method)
JOIN any_method USING (month_start, status_code)
