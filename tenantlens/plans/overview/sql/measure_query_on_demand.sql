-- The answers to the requests of the standard overview page.
WITH calls AS (
    SELECT * FROM {{clean_calls}} c LEFT JOIN {{api_endpoint_dimension}} e USING (endpoint)
), answers(request, group_key, measures, figures) AS (
    SELECT 'calls by category', json_object('category', category),
           ['calls', 'error_rate', 'distinct_users'],
           [count(*), avg(is_error::INT), count(DISTINCT user_id)]
    FROM calls GROUP BY 2
    UNION ALL
    SELECT 'writes of external applications',
           json_object('app_name', display_name, 'year_month', strftime(call_date, '%Y-%m')),
           ['calls', 'write_calls', 'write_rate'],
           [count(*), count(*) FILTER (is_write), avg(is_write::INT)]
    FROM calls JOIN {{directory_dimensions_export}} d ON member_id = app_id
    WHERE api_version = 'v1.0' AND is_external GROUP BY 2
    UNION ALL
    SELECT 'activity by capacity',
           json_object('capacity_name', capacity_name, 'operation_category', category),
           ['events', 'events_30d', 'success_rate'],
           [count(*), count(*) FILTER (event_date >= DATE '2026-03-02'), avg((NOT failed)::INT)]
    FROM {{clean_events}} GROUP BY 2
    UNION ALL
    SELECT 'refreshes by kind', json_object('kind', kind), ['refreshables', 'failure_rate'],
           [count(*), coalesce(sum(refresh_failures), 0) / nullif(sum(refresh_count), 0)]
    FROM (FROM {{refreshable_snapshots}} QUALIFY snapshot_time = max(snapshot_time) OVER ())
    GROUP BY 2
)
SELECT request, group_key::VARCHAR AS group_key, unnest(measures) AS measure,
       unnest(figures) AS value, NULL::VARCHAR AS text
FROM answers
