WITH fields AS (
    SELECT lower(id) AS event_id, row_id, fetched_at, field, value
    FROM (SELECT row_id, fetched_at, id, COLUMNS(* EXCLUDE (row_id, fetched_at, id))::VARCHAR
          FROM activity_events WHERE id <> '')
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_id, fetched_at, id))))
)
SELECT event_id, kept.row_id AS archived_row_id, field, kept.value AS archived_value,
       told.value AS copy_value, count(*) AS copies, min(told.fetched_at) AS first_fetched_at
FROM fields kept JOIN fields told USING (event_id, field)
WHERE kept.row_id IN (SELECT row_id FROM {{clean_events}}) AND kept.value IS DISTINCT FROM told.value
GROUP BY ALL
