WITH events AS (
    SELECT *, user_type ILIKE 'ServicePrincipal' AS is_service,
           is_service OR contains(actor, '@app') AS is_automated
    FROM {{clean_events}} WHERE event_date IS NOT NULL
)
SELECT event_date, count(*) AS events,
       count(*) FILTER (is_service) AS service_principal_events,
       count(*) FILTER (is_automated) AS automated_events,
       service_principal_events / count(*) AS service_principal_share,
       automated_events / count(*) AS automated_share,
       count(DISTINCT actor) FILTER (is_automated AND actor <> '') AS active_automations
FROM events
GROUP BY event_date
