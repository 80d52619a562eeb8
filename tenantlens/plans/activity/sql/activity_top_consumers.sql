WITH events AS {{clean_events}},
members(dimension, member) AS (
    SELECT 'user', actor FROM events
    UNION ALL SELECT 'service_principal', actor FROM events WHERE user_type ILIKE 'ServicePrincipal'
    UNION ALL SELECT 'workspace', workspace_id FROM events
    UNION ALL SELECT 'dataset', dataset_id FROM events
    UNION ALL SELECT 'operation', operation FROM events
)
SELECT dimension, member, count(*) AS events,
       rank() OVER (PARTITION BY dimension ORDER BY count(*) DESC) AS position
FROM members
WHERE member <> ''
GROUP BY dimension, member
QUALIFY position <= if(dimension = 'operation', 20, 10)
