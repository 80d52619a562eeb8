SELECT id,
       (SELECT {{readable_time}} FROM (SELECT record->>'activityDateTime' AS text))
           AS activity_time,
       coalesce(record->>'activityDisplayName', '') AS activity_display_name,
       coalesce(record->>'category', '') AS category,
       coalesce(record->>'operationType', '') AS operation_type,
       coalesce(record->>'result', '') AS result,
       coalesce(record->>'$.initiatedBy.user.userPrincipalName', '') AS initiated_by_user,
       coalesce(record->>'$.initiatedBy.app.displayName', '') AS initiated_by_app,
       coalesce(array_to_string(
           [coalesce(t->>'displayName', '') FOR t IN json_extract(record, '$.targetResources[*]')],
           '; '), '') AS target_resources
FROM {{landed_records}}
WHERE source = 'directoryAudits' AND id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, file_id, position) = 1
