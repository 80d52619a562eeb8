WITH hours AS (SELECT range AS h, printf('%02d', range) AS label FROM range(24))
SELECT coalesce(label, 'total') AS hour_label,
       count(*) FILTER (isodow(created_at) = 1) AS monday,
       count(*) FILTER (isodow(created_at) = 2) AS tuesday,
       count(*) FILTER (isodow(created_at) = 3) AS wednesday,
       count(*) FILTER (isodow(created_at) = 4) AS thursday,
       count(*) FILTER (isodow(created_at) = 5) AS friday,
       count(*) FILTER (isodow(created_at) = 6) AS saturday,
       count(*) FILTER (isodow(created_at) = 7) AS sunday,
       count(created_at) AS all_days
FROM hours LEFT JOIN {{clean_events}} e ON hour(created_at) = h
GROUP BY ROLLUP (label)
