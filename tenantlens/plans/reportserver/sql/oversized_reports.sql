SELECT path, created_by, refresh_class, size_bytes, count(log_entry_id) AS runs,
       max(time_start) AS last_run
FROM report_catalog LEFT JOIN report_executions ON item_path = path
WHERE type_name = 'Report' AND size_bytes > 1000000000
GROUP BY ALL
