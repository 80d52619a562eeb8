WITH runs AS (
    SELECT unnest(['source', 'server']) AS scope,
           unnest([coalesce(source_path, ''), '']) AS source_path, time_start, time_end
    FROM report_executions WHERE item_action = 'DataRefresh' AND time_end > time_start
), edges AS (
    SELECT scope, source_path, unnest([time_start, time_end]) AS moment, unnest([1, -1]) AS step
    FROM runs
), levels AS (
    SELECT *, sum(step) OVER in_order AS running,
           lead(epoch_us(moment)) OVER in_order - epoch_us(moment) AS micros
    FROM edges WINDOW in_order AS (PARTITION BY scope, source_path ORDER BY moment)
)
SELECT scope, source_path, count(*) // 2 AS refreshes, max(running)::BIGINT AS peak,
       first(moment ORDER BY running DESC, moment) AS first_peak_at, peak > 5 AS over_limit,
       coalesce(sum(micros) FILTER (running > 5), 0) / 1000000 AS seconds_over_limit,
       (13 * peak + 9) // 10 AS slots_needed
FROM levels
GROUP BY scope, source_path
