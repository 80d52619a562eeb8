WITH scheduled AS (
    SELECT item_path, time_start, refresh_class,
           (epoch_us(time_end) - epoch_us(time_start)) / 60000000 AS minutes_taken,
           (epoch_us(time_start) - lag(epoch_us(time_start)) OVER (
               PARTITION BY item_path ORDER BY time_start, log_entry_id)) / 60000000 AS gap
    FROM report_executions LEFT JOIN report_catalog ON path = item_path
    WHERE item_action = 'DataRefresh' AND request_type = 'Scheduled' AND item_path <> ''
)
SELECT item_path, time_start::DATE AS refresh_date, refresh_class, count(*) AS refreshes,
       count(*) FILTER (
           refresh_class = 'operational' AND gap < 15 OR refresh_class = 'analytical' AND gap < 60
       ) AS too_soon,
       CASE refresh_class WHEN 'operational' THEN refreshes > 24
                          WHEN 'analytical' THEN refreshes > 4
                          WHEN 'historical' THEN refreshes > 1
                          ELSE false END AS over_daily_limit,
       count(*) FILTER (minutes_taken > 30) AS too_long,
       count(*) FILTER (minutes_taken > 10 AND hour(time_start) BETWEEN 6 AND 21)
           AS heavy_in_daytime
FROM scheduled
GROUP BY 1, 2, 3
HAVING too_soon > 0 OR over_daily_limit OR too_long > 0 OR heavy_in_daytime > 0
