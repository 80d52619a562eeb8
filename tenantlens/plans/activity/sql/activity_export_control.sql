WITH exports AS (
    SELECT actor AS user_id, coalesce(report_id, '') AS report_id, count(*) AS exports,
           count(*) FILTER (is_success) AS successful_exports,
           count(DISTINCT client_ip) FILTER (client_ip <> '') AS client_ips,
           min(created_at) AS first_export, max(created_at) AS last_export
    FROM {{clean_events}}
    WHERE operation LIKE '%Export%' AND NOT regexp_matches(operation, 'Refresh|View')
    GROUP BY 1, 2
), known AS (
    SELECT lower(user_principal_name) AS address, account_enabled
    FROM directory_objects WHERE user_principal_name <> ''
)
SELECT *, CASE WHEN user_id IN (SELECT address FROM known WHERE account_enabled) THEN 'enabled'
               WHEN user_id IN (SELECT address FROM known) THEN 'disabled'
               ELSE 'unknown' END AS account_state
FROM exports
