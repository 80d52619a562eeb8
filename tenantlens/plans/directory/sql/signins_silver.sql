SELECT id,
       (SELECT {{readable_time}} FROM (SELECT record->>'createdDateTime' AS text)) AS created_at,
       coalesce(record->>'userPrincipalName', '') AS user_principal_name,
       coalesce(record->>'userId', '') AS user_id,
       coalesce(record->>'appDisplayName', '') AS app_display_name,
       coalesce(record->>'appId', '') AS app_id,
       coalesce(record->>'ipAddress', '') AS ip_address,
       coalesce(record->>'clientAppUsed', '') AS client_app_used,
       TRY_CAST(record->>'isInteractive' AS BOOLEAN) AS is_interactive,
       TRY_CAST(record->>'$.status.errorCode' AS BIGINT) AS error_code
FROM {{landed_records}}
WHERE source = 'signIns' AND id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, file_id, position) = 1
