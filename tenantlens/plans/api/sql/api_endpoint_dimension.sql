SELECT endpoint,
       CASE WHEN regexp_matches(endpoint,
                '(?i)/(users|groups|applications|servicePrincipals|directoryRoles)') THEN 'Identity'
            WHEN regexp_matches(endpoint, '(?i)/(messages|sendMail)') THEN 'Mail'
            WHEN regexp_matches(endpoint, '(?i)/(calendars|contacts)') THEN 'Calendar'
            WHEN regexp_matches(endpoint, '(?i)/drive') THEN 'Files'
            WHEN regexp_matches(endpoint, '(?i)/(teams|chats|channels)') THEN 'Teams'
            WHEN regexp_matches(endpoint, '(?i)/reports') THEN 'Reports'
            WHEN regexp_matches(endpoint, '(?i)/auditLogs') THEN 'Security'
            ELSE 'Other' END AS category,
       coalesce([split_part(s, '(', 1) FOR s IN string_split(lower(endpoint), '/')[2:]
                 IF regexp_full_match(split_part(s, '(', 1), '[a-z]+')][-1], '') AS sub_category,
       if(endpoint ILIKE 'https://graph.example/beta%', 'beta', 'v1.0') AS api_version,
       bool_or(is_write) AS is_write_operation
FROM {{clean_calls}}
WHERE endpoint IS NOT NULL
GROUP BY endpoint
