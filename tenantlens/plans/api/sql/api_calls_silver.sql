SELECT call_id, call_time, call_date, app_id, user_id,
       if(user_id = '', 'app-only', user_id) AS principal,
       endpoint, endpoint_category, http_method, status_code, duration_ms, is_error
FROM {{clean_calls}}
