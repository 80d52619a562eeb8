WITH loaded AS (
    SELECT date_trunc('week', fetched_at)::DATE AS load_week, nullif(lower(id), '') AS event_id,
           row_id
    FROM activity_events
), judged AS (
    SELECT load_week,
           CASE WHEN event_id IS NULL THEN 'without id'
                WHEN load_week > min(load_week) OVER (PARTITION BY event_id) THEN 'archived'
                WHEN row_id > min(row_id) OVER (PARTITION BY event_id, load_week) THEN 'repeated'
                ELSE 'added' END AS fate
    FROM loaded
)
SELECT load_week, count(*) AS rows_read,
       count(*) FILTER (fate = 'without id') AS without_id,
       count(*) FILTER (fate = 'archived') AS already_archived,
       count(*) FILTER (fate = 'repeated') AS repeated_in_load,
       count(*) FILTER (fate = 'added') AS added,
       (SELECT count(DISTINCT event_id) FROM loaded l WHERE l.load_week < j.load_week)
           AS rows_before,
       (SELECT count(DISTINCT event_id) FROM loaded l WHERE l.load_week <= j.load_week)
           AS rows_after
FROM judged j
GROUP BY load_week
