SELECT path,
       row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, file_id DESC, line_no DESC)
           AS recency,
       file_id, line_no, line, recency <= 10 AS shown
FROM {{server_log_lines}}
WHERE regexp_matches(line, '(?i)error|warning|fail') AND regexp_matches(line, '\d{4}-\d\d-\d\d')
QUALIFY recency <= 50
