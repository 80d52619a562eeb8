SELECT * FROM {{refreshable_snapshots}}
WHERE snapshot_time >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
