-- The first row of each event.
SELECT *, lower(id) AS event_id, lower(coalesce(user_id, '')) AS actor,
       is_success IS NOT TRUE AS failed,
       CASE WHEN operation LIKE '%Refresh%' THEN 'Refresh'
            WHEN operation LIKE '%View%' THEN 'Consultation'
            WHEN operation LIKE '%Export%' THEN 'Export'
            WHEN operation LIKE '%Get%' THEN 'API Read'
            WHEN regexp_matches(operation, 'Create|Update|Delete') THEN 'API Write'
            ELSE 'Autre' END AS category
FROM {{timed_activity}}
WHERE row_id IN (SELECT min(row_id) FROM activity_events WHERE id <> '' GROUP BY lower(id))
