SELECT user_email, customer_id, string_agg(role_name, ', ' ORDER BY role_name) AS via_roles
FROM {{role_grants}}
GROUP BY ALL
