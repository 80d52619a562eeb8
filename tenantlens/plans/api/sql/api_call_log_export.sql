SELECT * EXCLUDE (time_received)
FROM {{logged_calls}}
WHERE call_time >= TIMESTAMPTZ '2026-03-25 00:00:00+00'
