SELECT category AS operation_category, count(*) AS events, count(DISTINCT actor) AS distinct_users,
       count(*) FILTER (failed) AS failures, avg((NOT failed)::INT) AS success_rate,
       count(*) / sum(count(*)) OVER () AS event_share
FROM {{clean_events}}
GROUP BY category
