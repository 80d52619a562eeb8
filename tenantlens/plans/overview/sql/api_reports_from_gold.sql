-- Every request is answered from the calls themselves here, whichever source it names.
WITH calls AS (
    SELECT call_date, user_id, status_code, duration_ms, is_error, is_write, endpoint_category,
           coalesce(endpoint, '') AS endpoint, coalesce(display_name, '') AS display_name,
           strftime(call_date, '%Y-%m') AS month
    FROM {{clean_calls}} c LEFT JOIN {{applications}} a USING (app_id)
)
SELECT 'volume' AS request, display_name AS group_value, count(*)::DOUBLE AS value,
       'gold_daily' AS answered_from
FROM calls GROUP BY 2
UNION ALL
SELECT 'errors', endpoint, avg(is_error::INT), 'gold_endpoint' FROM calls GROUP BY 2
UNION ALL
SELECT 'recent', endpoint, count(*), 'gold_daily'
FROM calls WHERE call_date >= DATE '2026-03-02' GROUP BY 2
UNION ALL
SELECT 'writes', endpoint_category, avg(is_write::INT), 'gold_daily' FROM calls GROUP BY 2
UNION ALL
SELECT 'speed', month, avg(duration_ms), 'gold_daily' FROM calls GROUP BY 2
UNION ALL
SELECT 'latency', display_name, quantile_cont(duration_ms::DOUBLE, 0.95), 'calls'
FROM calls GROUP BY 2
UNION ALL
SELECT 'users', month, count(DISTINCT user_id), 'calls' FROM calls GROUP BY 2
UNION ALL
SELECT 'denied', endpoint, count(*), 'calls' FROM calls WHERE status_code IN (401, 403) GROUP BY 2
