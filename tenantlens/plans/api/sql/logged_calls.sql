-- Every row of the log under the model's names, with its endpoint.
SELECT request_id AS call_id, time_generated AS call_time, app_id, user_id, request_uri,
       rtrim(regexp_replace(regexp_replace(split_part(
           regexp_replace(nullif(request_uri, ''), 'https://graph\.example/v[0-9.]+', '', 'gi'),
           '?', 1),
           '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}', '{id}', 'g'),
           '\(period=''[^'']*''\)', '', 'gi'), '/') || if(request_uri <> '', '', NULL) AS endpoint,
       request_method AS http_method, response_status_code AS status_code, duration_ms, ip_address,
       user_agent, resource_tenant_id, operation_id, time_received
FROM api_calls
