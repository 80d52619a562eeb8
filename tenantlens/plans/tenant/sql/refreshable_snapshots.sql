-- Every snapshot of the refresh counters, flat.
SELECT fetched_at AS snapshot_time, id, record->>'name' AS name, record->>'kind' AS kind,
       (SELECT {{readable_time}} FROM (SELECT record->>'startTime' AS text)) AS start_time,
       (SELECT {{readable_time}} FROM (SELECT record->>'endTime' AS text)) AS end_time,
       TRY_CAST(record->>'refreshCount' AS BIGINT) AS refresh_count,
       TRY_CAST(record->>'refreshFailures' AS BIGINT) AS refresh_failures,
       TRY_CAST(record->>'averageDuration' AS DOUBLE) AS average_duration,
       TRY_CAST(record->>'medianDuration' AS DOUBLE) AS median_duration,
       TRY_CAST(record->>'refreshesPerDay' AS DOUBLE) AS refreshes_per_day,
       record->>'$.capacity.id' AS capacity_id, record->>'$.capacity.displayName' AS capacity_name,
       record->>'$.group.id' AS workspace_id, record->>'$.group.name' AS workspace_name
FROM {{landed_records}}
WHERE source = 'refreshables' AND id <> ''
QUALIFY row_number() OVER (PARTITION BY fetched_at, id ORDER BY file_id, position) = 1
