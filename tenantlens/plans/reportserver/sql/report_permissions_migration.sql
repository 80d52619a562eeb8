WITH known(target_role) AS (
    VALUES ('Browser'), ('Content Manager'), ('My Reports'), ('Publisher'), ('Report Builder')
)
SELECT DISTINCT path, type_name, coalesce(group_user_name, '') AS group_user_name, role_name,
       target_role, if(target_role IS NULL, 'role_missing', 'applied') AS outcome
FROM {{granted_roles}} g LEFT JOIN known ON lower(target_role) = lower(role_name)
WHERE inherit_parent IS NOT TRUE
