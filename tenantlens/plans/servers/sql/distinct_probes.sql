SELECT path AS url, fetched_at, http_status, elapsed_ms,
       coalesce(http_status BETWEEN 200 AND 299, false) AS is_up
FROM landed_files
WHERE source = 'probe'
QUALIFY file_id = min(file_id) OVER (PARTITION BY path, fetched_at)
