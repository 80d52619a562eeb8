WITH judged AS (
    SELECT path, created_by, lower(trim(created_by, ' ')) AS owner,
           CASE WHEN coalesce(owner, '') = '' THEN 'blank'
                WHEN owner IN (SELECT lower(user_principal_name) FROM directory_objects
                               WHERE account_enabled) THEN NULL
                WHEN owner IN (SELECT lower(user_principal_name) FROM directory_objects)
                    THEN 'disabled'
                ELSE 'unknown' END AS reason
    FROM report_catalog WHERE type_name = 'Report'
)
SELECT path, created_by, reason, count(log_entry_id) AS runs, max(time_start) AS last_run
FROM judged LEFT JOIN report_executions ON item_path = path
WHERE reason IS NOT NULL
GROUP BY ALL
