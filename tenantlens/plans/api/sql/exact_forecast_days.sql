-- The rows of the volume forecast, with the two columns that are not learned.
WITH calls AS {{clean_calls}},
days AS (
    SELECT DISTINCT app_id, DATE '2026-03-04' + unnest(range(28))::INT AS forecast_date
    FROM calls WHERE call_date < DATE '2026-03-04'
)
SELECT app_id, forecast_date, count(*) FILTER (call_date = forecast_date) AS actual_calls,
       count(*) FILTER (
           isodow(call_date) = isodow(forecast_date)
           AND call_date BETWEEN DATE '2026-02-04' AND DATE '2026-03-03'
       ) / 4 AS baseline_calls
FROM days JOIN calls USING (app_id)
GROUP BY ALL
