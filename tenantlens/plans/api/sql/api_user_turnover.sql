WITH weekly AS (
    SELECT DISTINCT app_id, user_id, date_trunc('week', call_date)::DATE AS week_start
    FROM {{clean_calls}}
), visits AS (
    SELECT *, lag(week_start) OVER own AS last_week, lead(week_start) OVER own AS next_week
    FROM weekly WINDOW own AS (PARTITION BY app_id, user_id ORDER BY week_start)
), moves AS (
    SELECT app_id, week_start,
           CASE WHEN last_week IS NULL THEN 'new'
                WHEN last_week = week_start - 7 THEN 'retained'
                ELSE 'returned' END AS move
    FROM visits
    UNION ALL
    SELECT app_id, week_start + 7, 'lapsed' FROM visits
    WHERE next_week IS DISTINCT FROM week_start + 7
      AND week_start < (SELECT max(week_start) FROM weekly)
), weeks AS (
    SELECT app_id, week_start, count(*) FILTER (move <> 'lapsed') AS active_users,
           count(*) FILTER (move = 'new') AS new_users,
           count(*) FILTER (move = 'retained') AS retained_users,
           count(*) FILTER (move = 'returned') AS returned_users,
           count(*) FILTER (move = 'lapsed') AS lapsed_users
    FROM moves GROUP BY 1, 2
)
SELECT *, (sum(new_users) OVER (PARTITION BY app_id ORDER BY week_start))::BIGINT AS ever_users,
       retained_users / nullif(retained_users + lapsed_users, 0) AS retention_rate
FROM weeks
