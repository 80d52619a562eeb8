-- Every collected row with its creation time, where that is readable.
SELECT * EXCLUDE (text), {{readable_time}} AS created_at, created_at::DATE AS event_date
FROM (SELECT *, creation_time AS text FROM activity_events)
