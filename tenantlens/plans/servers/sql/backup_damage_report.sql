WITH checked AS {{backup_folder_check}}
SELECT failed.path, failed.status,
       CASE WHEN failed.status = 'unreadable' THEN 'unreadable'
            WHEN failed.status = 'missing' THEN if(bool_or(copy.status = 'new'), 'moved', 'deleted')
            WHEN failed.sha256 = failed.expected_sha256 THEN 'misrecorded'
            WHEN failed.size_bytes = 0 THEN 'emptied'
            WHEN failed.size_bytes < failed.expected_size_bytes THEN 'shrunk'
            WHEN failed.size_bytes > failed.expected_size_bytes THEN 'grown'
            ELSE 'altered' END AS damage,
       failed.size_bytes, failed.expected_size_bytes,
       count(copy.path) AS intact_copies, min(copy.path) AS intact_copy
FROM checked failed
LEFT JOIN checked copy ON copy.sha256 = failed.expected_sha256 AND copy.size_bytes > 0
WHERE failed.status IN ('changed', 'missing', 'unreadable')
GROUP BY failed.path, failed.status, failed.sha256, failed.expected_sha256, failed.size_bytes,
         failed.expected_size_bytes
