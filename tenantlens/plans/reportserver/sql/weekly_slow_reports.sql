WITH renders AS (
    SELECT *, (time_data_retrieval + time_processing + time_rendering)::DOUBLE AS ms
    FROM report_executions WHERE item_action = 'Render' AND item_path <> ''
), weeks AS (
    SELECT date_trunc('week', time_start)::DATE AS week_start, item_path, count(*) AS renders,
           avg(ms) AS avg_ms, quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms,
           count(*) FILTER (lower(status) <> 'rssuccess') / count(*) AS failure_share
    FROM renders GROUP BY 1, 2 HAVING count(ms) > 0
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY avg_ms DESC, item_path) AS position,
       * EXCLUDE (week_start)
FROM weeks
QUALIFY position <= 10
