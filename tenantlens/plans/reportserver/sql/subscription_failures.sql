SELECT path, subscription_no, s.subscription_id, s.description, s.last_status, s.last_run_time
FROM (
    SELECT path, generate_subscripts(subscriptions, 1) AS subscription_no,
           unnest(subscriptions) AS s
    FROM report_catalog
)
WHERE s.last_run_time > TIMESTAMPTZ '2026-03-31 00:00:00+00'
  AND s.last_status NOT ILIKE 'Mail sent to%' AND s.last_status NOT ILIKE 'File written%'
