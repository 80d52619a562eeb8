-- The scored refreshes, with their outcome and the smoothed failure rate of their data source.
WITH refreshes AS (
    SELECT log_entry_id, coalesce(source_path, '') AS source,
           lower(status) <> 'rssuccess' AS failed, time_start::DATE < DATE '2026-03-01' AS trains
    FROM report_executions WHERE item_action = 'DataRefresh' AND status IS NOT NULL
)
SELECT log_entry_id, failed,
       (count(*) FILTER (trains AND failed) OVER same_source
           + 20 * coalesce(avg(failed::INT) FILTER (trains) OVER (), 0))
       / (count(*) FILTER (trains) OVER same_source + 20) AS baseline_risk
FROM refreshes
WINDOW same_source AS (PARTITION BY source)
QUALIFY NOT trains
