SELECT count(*) FILTER (type_name = 'Folder') AS folder_count,
       count(*) FILTER (type_name = 'Report') AS report_count,
       count(*) FILTER (type_name = 'DataSource') AS data_source_count,
       coalesce(sum(list_count(subscriptions)) FILTER (type_name = 'Report'), 0)::BIGINT
           AS subscription_count,
       (SELECT count(*) FROM {{granted_roles}}) AS permission_count,
       coalesce(sum(size_bytes) FILTER (type_name = 'Report'), 0)::BIGINT AS total_report_bytes
FROM report_catalog
