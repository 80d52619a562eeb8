WITH runs(run_no, cutoff) AS (
    VALUES (1, TIMESTAMPTZ '2026-03-04 10:00:00+00'), (2, TIMESTAMPTZ 'infinity')
), calls AS (
    SELECT run_no, c.* FROM runs JOIN {{clean_calls}} c ON time_received < cutoff
), records AS (
    SELECT run_no, source, id FROM runs JOIN {{landed_records}} r ON fetched_at < cutoff
), audits AS (
    SELECT run_no, a.*
    FROM (SELECT DISTINCT run_no, id FROM records WHERE source = 'directoryAudits')
    JOIN {{directory_audits_silver}} a USING (id)
), users AS (
    SELECT id FROM directory_objects WHERE object_type = 'user'
), apps AS (
    SELECT app_id FROM {{applications}}
), sizes(run_no, table_name, n) AS (
    SELECT run_no, 'bronze_calls', count(*)
    FROM runs JOIN api_calls ON time_received < cutoff GROUP BY 1
    UNION ALL SELECT run_no, 'bronze_signins', count(*)
    FROM records WHERE source = 'signIns' GROUP BY 1
    UNION ALL SELECT run_no, 'bronze_audits', count(*)
    FROM records WHERE source = 'directoryAudits' GROUP BY 1
    UNION ALL SELECT run_no, 'api_calls_silver', count(*) FROM calls GROUP BY 1
    UNION ALL SELECT run_no, 'signins_silver', count(DISTINCT id)
    FROM records WHERE source = 'signIns' AND id <> '' GROUP BY 1
    UNION ALL SELECT run_no, 'directory_audits_silver', count(*) FROM audits GROUP BY 1
    UNION ALL SELECT run_no, 'directory_audit_summary',
                     count(DISTINCT (activity_time::DATE, category, activity_display_name))
    FROM audits WHERE activity_time IS NOT NULL GROUP BY 1
    UNION ALL SELECT run_no, 'user_dimension', count(*) FROM runs, users GROUP BY 1
    UNION ALL SELECT run_no, 'application_dimension', count(*) FROM runs, apps GROUP BY 1
    UNION ALL SELECT run_no, 'api_endpoint_dimension', count(DISTINCT endpoint)
    FROM calls GROUP BY 1
    UNION ALL SELECT run_no, 'calendar_dimension',
                     make_date(year(max(call_date)) + 1, 1, 1)
                     - make_date(year(min(call_date)), 1, 1)
    FROM calls GROUP BY 1
    UNION ALL SELECT run_no, 'api_calls_gold_daily', count(DISTINCT (
        call_date, app_id, coalesce(endpoint, ''), endpoint_category, coalesce(http_method, '')))
    FROM calls GROUP BY 1
    UNION ALL SELECT run_no, 'api_endpoint_rankings', count(DISTINCT coalesce(endpoint, ''))
    FROM calls GROUP BY 1
    UNION ALL SELECT run_no, 'api_app_governance', count(*)
    FROM (SELECT run_no, app_id FROM calls UNION SELECT run_no, app_id FROM runs, apps)
    WHERE app_id <> '' GROUP BY 1
), coverage AS (
    SELECT run_no, count(call_id) AS everything, count(endpoint) AS with_endpoint,
           count(*) FILTER (user_id IN (FROM users)) AS with_user,
           count(*) FILTER (app_id IN (FROM apps)) AS with_app,
           count(*) FILTER (app_id <> '') AS with_any_app
    FROM runs LEFT JOIN calls USING (run_no) GROUP BY 1
), expected(run_no, table_name, calls_covered) AS (
    SELECT run_no, 'user_dimension', with_user FROM coverage
    UNION ALL SELECT run_no, 'application_dimension', with_app FROM coverage
    UNION ALL SELECT run_no, 'api_endpoint_dimension', with_endpoint FROM coverage
    UNION ALL SELECT run_no, unnest(['calendar_dimension', 'api_calls_gold_daily',
                                     'api_endpoint_rankings']), everything
    FROM coverage
    UNION ALL SELECT run_no, 'api_app_governance', with_any_app FROM coverage
    UNION ALL SELECT run_no, unnest(['bronze_calls', 'bronze_signins', 'bronze_audits',
                                     'api_calls_silver', 'signins_silver',
                                     'directory_audits_silver', 'directory_audit_summary']), NULL
    FROM runs
)
SELECT run_no, table_name, coalesce(n, 0) AS row_count, calls_covered
FROM expected LEFT JOIN sizes USING (run_no, table_name)
