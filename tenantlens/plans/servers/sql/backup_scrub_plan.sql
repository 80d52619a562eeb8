WITH readings AS (
    SELECT path, recorded_at AS read_at, size_bytes AS size_then
    FROM backup_manifest WHERE sha256 <> ''
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY recorded_at DESC, entry_id DESC) = 1
), queued AS (
    SELECT path, octet_length(body) AS size_bytes, modified_at, read_at,
           coalesce(size_bytes, 0) + 262144 AS cost,
           CASE WHEN read_at IS NULL THEN 'never_read'
                WHEN size_bytes <> size_then THEN 'resized'
                WHEN modified_at > read_at THEN 'rewritten'
                ELSE 'routine' END AS reason
    FROM backup_files LEFT JOIN readings USING (path)
)
SELECT path, size_bytes, modified_at, read_at, reason,
       ((sum(cost) OVER queue - cost) // ((sum(cost) OVER () + 6) // 7) + 1)::INT AS night
FROM queued
WINDOW queue AS (PARTITION BY reason = 'routine'
                 ORDER BY if(reason = 'routine', read_at, modified_at) NULLS FIRST, path)
