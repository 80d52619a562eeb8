WITH daily AS (
    SELECT event_date AS d, count(*) AS n FROM {{clean_events}} WHERE d IS NOT NULL GROUP BY 1
), days AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS event_date FROM daily
)
SELECT event_date,
       coalesce(max(n) FILTER (d = event_date), 0) AS events,
       coalesce(max(n) FILTER (d = event_date - 1), 0) AS previous_day_events,
       (events - previous_day_events) / nullif(previous_day_events, 0) AS day_change,
       avg(n) AS moving_average,
       coalesce(2 * events * count(n) > 3 * sum(n), false) AS is_spike
FROM days LEFT JOIN daily ON d BETWEEN event_date - 6 AND event_date
GROUP BY event_date
