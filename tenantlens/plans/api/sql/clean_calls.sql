-- Each call once, with null keys as empty text.
SELECT DISTINCT ON (call_id)
       * REPLACE (coalesce(app_id, '') AS app_id, coalesce(user_id, '') AS user_id),
       call_time::DATE AS call_date,
       coalesce(status_code >= 400, false) AS is_error,
       coalesce(upper(http_method) IN ('POST', 'PUT', 'PATCH', 'DELETE'), false) AS is_write,
       CASE WHEN coalesce(request_uri, '') = '' THEN 'Unknown'
            WHEN regexp_matches(request_uri,
                '/(users|groups|applications|servicePrincipals|directoryRoles)') THEN 'Identity'
            WHEN regexp_matches(request_uri, '/(messages|sendMail|mailFolders)') THEN 'Mail'
            WHEN regexp_matches(request_uri, '/(calendars|events|contacts)') THEN 'Calendar'
            WHEN regexp_matches(request_uri, '/(drive|sites)') THEN 'Files'
            WHEN regexp_matches(request_uri, '/(teams|chats|channels)') THEN 'Teams'
            WHEN regexp_matches(request_uri, '/reports') THEN 'Reports'
            WHEN regexp_matches(request_uri, '/(auditLogs|security)') THEN 'Security'
            ELSE 'Other' END AS endpoint_category
FROM {{logged_calls}}
