SELECT log_entry_id, row_number() OVER (ORDER BY time_start DESC, log_entry_id DESC) AS recency,
       item_path, user_name, time_start, time_data_retrieval, time_processing, time_rendering,
       status, byte_count, row_count
FROM report_executions
WHERE time_start >= TIMESTAMPTZ '2026-03-31 00:00:00+00' AND lower(status) <> 'rssuccess'
