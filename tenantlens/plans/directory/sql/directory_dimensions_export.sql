SELECT 'user' AS dimension, id AS member_id, display_name, account_enabled, user_principal_name,
       department, job_title, NULL AS service_principal_type, NULL AS owner_tenant_id,
       NULL AS is_external
FROM directory_objects WHERE object_type = 'user'
UNION ALL
SELECT 'application', app_id, display_name, account_enabled, NULL, NULL, NULL,
       service_principal_type, app_owner_organization_id,
       lower(app_owner_organization_id) IS DISTINCT FROM '00000000-0000-4000-8000-00000000c0de'
FROM {{applications}}
