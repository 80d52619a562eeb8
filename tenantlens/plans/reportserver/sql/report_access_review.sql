WITH RECURSIVE reached(path, item_path) AS (
    SELECT path, path FROM report_catalog WHERE inherit_parent IS NOT TRUE
    UNION ALL
    SELECT r.path, c.path
    FROM reached r JOIN report_catalog c ON c.parent_path = r.item_path AND c.inherit_parent
), grants AS (
    SELECT DISTINCT path, lower(group_user_name) AS principal, lower(role_name) AS role_name
    FROM {{granted_roles}}
    WHERE path IN (SELECT path FROM reached) AND group_user_name <> '' AND role_name <> ''
), accounts AS (
    SELECT lower(user_principal_name) AS principal, bool_or(account_enabled IS TRUE) AS enabled
    FROM directory_objects GROUP BY 1
)
SELECT path, principal, role_name,
       (SELECT count(*) FROM reached r WHERE r.path = g.path) AS items_reached,
       CASE WHEN NOT contains(principal, '@') THEN 'group'
            WHEN enabled THEN 'enabled'
            WHEN NOT enabled THEN 'disabled'
            ELSE 'unknown' END AS account_state,
       if(contains(principal, '@'), (
           SELECT count(*) FROM reached r JOIN report_executions e USING (item_path)
           WHERE r.path = g.path AND lower(e.user_name) = g.principal
             AND year(e.time_start) = 2026 AND quarter(e.time_start) = 1
       ), NULL) AS runs,
       role_name <> 'browser' AS beyond_read
FROM grants g LEFT JOIN accounts USING (principal)
