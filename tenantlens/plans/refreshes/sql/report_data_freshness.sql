WITH succeeded AS (
    SELECT * FROM report_executions WHERE item_path <> '' AND lower(status) = 'rssuccess'
), ages AS (
    SELECT item_path, date_trunc('week', time_start)::DATE AS week_start,
           (epoch_us(time_start) - (
               SELECT epoch_us(max(f.time_end)) FROM succeeded f
               WHERE f.item_path = r.item_path AND f.item_action = 'DataRefresh'
                 AND f.time_end BETWEEN f.time_start AND r.time_start
           )) / 1e6 AS age
    FROM succeeded r WHERE item_action = 'Render'
)
SELECT item_path, week_start, count(*) AS renders, count(*) - count(age) AS unknown_age,
       count(*) FILTER (age > 86400) AS stale_renders,
       stale_renders / nullif(count(age), 0) AS stale_share,
       avg(age) AS avg_age_seconds, max(age) AS max_age_seconds
FROM ages
GROUP BY 1, 2
