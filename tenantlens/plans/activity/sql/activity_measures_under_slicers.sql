-- Each selection is set against all events of its week, and every measure picks its own from them.
WITH events AS (
    SELECT event_date, category, lower(coalesce(user_type, '')) AS user_type, NOT failed AS ok,
           if(category = 'Consultation', coalesce(report_id, ''), NULL) AS viewed
    FROM {{clean_events}} WHERE event_date IS NOT NULL
), compared AS (
    SELECT s.event_date, s.category AS operation_category, s.user_type, s.ok AS is_success,
           e.category, e.user_type AS actor_type, e.ok, e.viewed,
           s.event_date - e.event_date AS days_back, s.category = e.category AS same_category,
           s.user_type = e.user_type AS same_type, s.ok = e.ok AS same_outcome,
           same_category AND same_type AND same_outcome AS on_any_day,
           days_back = 0 AND same_type AND same_outcome AS of_any_category,
           days_back = 0 AND same_category AND same_type AS of_any_outcome
    FROM (SELECT DISTINCT event_date, category, user_type, ok FROM events) s
    JOIN events e ON e.event_date BETWEEN s.event_date - 6 AND s.event_date
)
SELECT event_date, operation_category, user_type, is_success,
       count(*) FILTER (on_any_day AND days_back = 0) AS events,
       count(*) FILTER (of_any_category AND category = 'Refresh') AS refreshes,
       count(*) FILTER (of_any_category AND category = 'Export') AS exports,
       count(*) FILTER (of_any_category AND category = 'Consultation') AS consultations,
       count(*) FILTER (of_any_category AND category LIKE 'API %') AS api_events,
       count(*) FILTER (of_any_outcome AND ok) AS successes,
       count(*) FILTER (of_any_outcome AND NOT ok) AS failures,
       count(*) FILTER (days_back = 0 AND same_category AND same_outcome
                        AND actor_type = 'serviceprincipal') AS service_principal_events,
       count(*) FILTER (on_any_day AND days_back = 1) AS previous_day_events,
       count(DISTINCT viewed) FILTER (of_any_category) AS reports_viewed,
       successes / events AS success_rate,
       service_principal_events / events AS automation_share,
       count(*) FILTER (days_back = 0 AND same_type AND category = 'Refresh' AND NOT ok)
           / nullif(refreshes, 0) AS refresh_failure_rate,
       count(*) FILTER (on_any_day)
           / count(DISTINCT days_back) FILTER (on_any_day) AS moving_average
FROM compared
GROUP BY 1, 2, 3, 4
