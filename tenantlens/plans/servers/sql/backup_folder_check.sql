WITH baselines AS (
    SELECT path, recorded_at AS first_seen, size_bytes AS expected_size_bytes,
           upper(sha256) AS expected_sha256
    FROM backup_manifest WHERE sha256 <> ''
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY recorded_at, entry_id) = 1
), files AS (
    SELECT path, octet_length(body) AS size_bytes, upper(sha256(body)) AS sha256 FROM backup_files
)
SELECT coalesce(f.path, b.path) AS path,
       CASE WHEN f.path IS NULL THEN 'missing'
            WHEN f.sha256 IS NULL THEN 'unreadable'
            WHEN b.path IS NULL THEN 'new'
            WHEN f.sha256 <> expected_sha256 OR size_bytes <> expected_size_bytes THEN 'changed'
            ELSE 'unchanged' END AS status,
       size_bytes, f.sha256, first_seen, expected_size_bytes, expected_sha256
FROM files f FULL JOIN baselines b ON b.path = f.path
