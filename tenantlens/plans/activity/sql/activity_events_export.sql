SELECT event_date AS slice_date, coalesce(id, '') AS id, created_at,
       coalesce(operation, '') AS operation, coalesce(user_id, '') AS user_id,
       coalesce(user_type, '') AS user_type, coalesce(item_name, '') AS item_name,
       coalesce(workspace_name, '') AS workspace_name, coalesce(dataset_name, '') AS dataset_name,
       coalesce(report_name, '') AS report_name, coalesce(user_agent, '') AS user_agent, is_success
FROM {{timed_activity}}
WHERE event_date BETWEEN DATE '2026-03-25' AND DATE '2026-03-31'
