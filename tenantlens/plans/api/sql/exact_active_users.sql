-- The numbers of users that the rolling active users estimate.
WITH named AS (FROM {{clean_calls}} WHERE user_id <> ''),
days AS (SELECT app_id, call_date, count(*) AS calls FROM named GROUP BY ALL)
SELECT d.app_id, d.call_date, d.calls,
       count(DISTINCT user_id) FILTER (n.call_date = d.call_date) AS users_1d,
       count(DISTINCT user_id) FILTER (n.call_date > d.call_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM days d
JOIN named n ON n.app_id = d.app_id AND n.call_date BETWEEN d.call_date - 29 AND d.call_date
GROUP BY ALL
