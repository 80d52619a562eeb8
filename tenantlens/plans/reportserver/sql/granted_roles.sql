-- One row per item, principal and non-null role in the item's own policies.
SELECT * FROM (
    SELECT path, type_name, inherit_parent, policy.group_user_name,
           unnest(policy.roles) AS role_name
    FROM (SELECT *, unnest(policies) AS policy FROM report_catalog)
)
WHERE role_name IS NOT NULL
