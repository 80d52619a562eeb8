WITH counted AS (SELECT * FROM {{refreshable_snapshots}} WHERE refresh_count IS NOT NULL)
SELECT s.id, s.snapshot_time, p.snapshot_time AS previous_snapshot,
       s.refresh_count - if(s.refresh_count < p.refresh_count, 0, p.refresh_count) AS new_refreshes,
       s.refresh_failures - if(s.refresh_count < p.refresh_count, 0, p.refresh_failures)
           AS new_failures,
       coalesce(s.refresh_count < p.refresh_count, false) AS was_reset
FROM counted s ASOF LEFT JOIN counted p ON p.id = s.id AND s.snapshot_time > p.snapshot_time
