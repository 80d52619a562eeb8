WITH runs(as_of) AS (VALUES (DATE '2026-02-01'), (DATE '2026-03-01'), (DATE '2026-04-01')),
seen AS (
    SELECT as_of, source, fetched_at, nullif(id, '') AS id,
           fetched_at = max(fetched_at) OVER (PARTITION BY as_of, source) AS is_latest
    FROM runs JOIN {{landed_records}} r ON fetched_at::DATE < as_of
), activity AS (
    SELECT * FROM runs JOIN {{timed_activity}} a ON fetched_at::DATE < as_of
), counts(as_of, table_name, n) AS (
    SELECT as_of, source, count(DISTINCT id) FROM seen WHERE is_latest GROUP BY 1, 2
    UNION ALL
    SELECT as_of, 'refreshables_history', count(DISTINCT (fetched_at, id))
    FROM seen WHERE source = 'refreshables' AND id IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT as_of, 'activities', count(*)
    FROM activity WHERE event_date BETWEEN as_of - 7 AND as_of - 1 GROUP BY 1
    UNION ALL
    SELECT as_of, 'activities_archive', count(DISTINCT nullif(lower(id), ''))
    FROM activity GROUP BY 1
), expected AS (
    SELECT as_of, unnest(['workspaces', 'items', 'capacities', 'refreshables',
                          'refreshables_history', 'activities', 'activities_archive']) AS table_name
    FROM runs
)
SELECT as_of, table_name, coalesce(n, 0) AS row_count
FROM expected LEFT JOIN counts USING (as_of, table_name)
