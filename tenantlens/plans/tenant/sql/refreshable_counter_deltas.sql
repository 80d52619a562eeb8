WITH totals AS (
    SELECT coalesce(workspace_id, '') AS workspace_id, snapshot_time, count(*) AS n,
           coalesce(sum(refresh_count), 0)::BIGINT AS refreshes,
           coalesce(sum(refresh_failures), 0)::BIGINT AS failures
    FROM {{refreshable_snapshots}} GROUP BY 1, 2
)
SELECT workspace_id, sum(n)::BIGINT AS snapshot_rows,
       min(snapshot_time) AS first_snapshot, max(snapshot_time) AS last_snapshot,
       arg_max(refreshes, snapshot_time) - arg_min(refreshes, snapshot_time) AS refresh_count_delta,
       arg_max(failures, snapshot_time) - arg_min(failures, snapshot_time) AS failures_delta
FROM totals
GROUP BY workspace_id
