WITH hours AS (
    SELECT date_trunc('hour', time_start) AS hour_start, coalesce(item_path, '') AS item_path,
           count(*) AS refreshes
    FROM report_executions WHERE item_action = 'DataRefresh' GROUP BY 1, 2
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY refreshes DESC, item_path) AS position,
       item_path, refreshes, sum(refreshes) OVER (PARTITION BY hour_start)::BIGINT AS hour_total,
       refreshes / hour_total AS hour_share
FROM hours
QUALIFY position <= 10
