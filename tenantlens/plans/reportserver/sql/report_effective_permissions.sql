WITH RECURSIVE governed(path, governing_path, levels_up) AS (
    SELECT path, path, 0 FROM report_catalog WHERE inherit_parent IS NOT TRUE
    UNION ALL
    SELECT c.path, g.governing_path, g.levels_up + 1
    FROM governed g JOIN report_catalog c ON c.parent_path = g.path AND c.inherit_parent
)
SELECT DISTINCT c.path, coalesce(r.group_user_name, '') AS group_user_name,
       coalesce(r.role_name, '') AS role_name, governing_path, levels_up
FROM report_catalog c
LEFT JOIN governed g ON g.path = c.path
LEFT JOIN {{granted_roles}} r
       ON r.path = governing_path AND r.group_user_name <> '' AND r.role_name <> ''
