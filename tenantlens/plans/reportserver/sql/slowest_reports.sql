SELECT row_number() OVER (ORDER BY avg_ms DESC NULLS LAST, item_path) AS position, *
FROM (
    SELECT coalesce(item_path, '') AS item_path,
           trunc(avg(time_data_retrieval + time_processing + time_rendering))::BIGINT AS avg_ms,
           count(*) AS runs
    FROM report_executions WHERE time_start > TIMESTAMPTZ '2026-03-02 00:00:00+00' GROUP BY 1
)
QUALIFY position <= 20
