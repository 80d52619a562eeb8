SELECT *, CASE WHEN previous_sha256 IS NULL THEN 'new'
               WHEN previous_sha256 = sha256 THEN 'unchanged'
               ELSE 'changed' END AS status
FROM (
    SELECT file_id, path, fetched_at, strlen(body) AS size_bytes, upper(sha256(body)) AS sha256,
           lag(upper(sha256(body))) OVER (PARTITION BY path ORDER BY fetched_at, file_id)
               AS previous_sha256
    FROM landed_files WHERE body IS NOT NULL
)
