SELECT row_id, id, creation_time, created_at, operation, user_id
FROM {{clean_events}}
WHERE created_at IS NULL OR created_at >= TIMESTAMP '2026-01-01'
