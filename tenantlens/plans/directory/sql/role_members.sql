SELECT DISTINCT lower(user_principal_name) AS user_email, role_name
FROM (SELECT user_principal_name, unnest(roles) AS role_name FROM directory_objects)
WHERE user_principal_name <> '' AND role_name <> ''
