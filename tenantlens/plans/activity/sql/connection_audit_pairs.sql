SELECT activity, lower(coalesce(user_id, '')) AS user_id, count(*) AS events,
       min(created_at) AS first_event, max(created_at) AS last_event
FROM {{connection_audit_export}}
GROUP BY 1, 2
