WITH latest AS (
    SELECT * FROM {{refreshable_snapshots}} QUALIFY snapshot_time = max(snapshot_time) OVER ()
)
SELECT coalesce(capacity_id, '') AS capacity_id, count(*) AS refreshables,
       coalesce(sum(refresh_count), 0)::BIGINT AS refresh_count,
       coalesce(sum(refresh_failures), 0)::BIGINT AS refresh_failures,
       coalesce(sum(refresh_failures), 0) / nullif(sum(refresh_count), 0) AS failure_rate,
       avg(refreshes_per_day) AS mean_refreshes_per_day,
       avg(average_duration) AS mean_duration_seconds
FROM latest
GROUP BY 1
