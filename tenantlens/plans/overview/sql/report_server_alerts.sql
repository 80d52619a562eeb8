WITH observed(rule, entity, observed_at, is_breach) AS (
    SELECT 'slow_render', item_path, time_start,
           time_data_retrieval + time_processing + time_rendering > 10000 AS is_slow
    FROM report_executions WHERE item_action = 'Render' AND item_path <> '' AND is_slow IS NOT NULL
    UNION ALL
    SELECT 'portal_authentication', path, fetched_at, http_status IS NOT DISTINCT FROM 401
    FROM landed_files WHERE source = 'probe'
    QUALIFY file_id = min(file_id) OVER (PARTITION BY path, fetched_at)
)
SELECT rule, entity, observed_at::DATE AS alert_date, count(*) AS observations,
       count(*) FILTER (is_breach) AS breaches, breaches / observations AS breach_share,
       min(observed_at) FILTER (is_breach) AS first_breach,
       max(observed_at) FILTER (is_breach) AS last_breach
FROM observed
GROUP BY 1, 2, 3
HAVING breaches > 0
