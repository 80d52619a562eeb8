SELECT coalesce(role_name, '(none)') AS role_name,
       date_trunc('month', created_at)::DATE AS month_start,
       count(*) AS accesses, count(*) FILTER (failed) AS failed_accesses,
       count(DISTINCT actor) AS active_users,
       count(DISTINCT dataset_id) FILTER (dataset_id <> '') AS datasets,
       accesses / active_users AS accesses_per_user
FROM {{clean_events}} e LEFT JOIN {{role_members}} m ON user_email = actor
WHERE created_at IS NOT NULL
GROUP BY 1, 2
