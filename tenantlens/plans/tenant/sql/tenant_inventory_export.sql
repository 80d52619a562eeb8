WITH latest AS (
    SELECT * FROM {{landed_records}}
    WHERE source IN ('workspaces', 'items', 'capacities')
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY source)
)
SELECT source, id, if(source = 'capacities', record->>'displayName', record->>'name') AS name,
       record->>'type' AS type, record->>'state' AS state, record->>'capacityId' AS capacity_id,
       record->>'workspaceId' AS workspace_id, record->>'description' AS description,
       record->>'sku' AS sku, record->>'region' AS region,
       CASE WHEN json_type(record, '$.admins') = 'ARRAY'
            THEN coalesce(array_to_string(record->>'$.admins[*]', ';'), '') END AS admins
FROM latest
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY file_id, position) = 1
