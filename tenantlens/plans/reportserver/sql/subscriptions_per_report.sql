WITH entries AS (
    SELECT * FROM (SELECT path, unnest(subscriptions) AS s FROM report_catalog)
    WHERE s.subscription_id IS NOT NULL
)
SELECT path, count(s) AS subscription_count,
       count(*) FILTER (s.is_data_driven) AS data_driven_count,
       count(s) > 10 AS over_cap, rank() OVER (ORDER BY count(s) DESC) AS load_rank
FROM report_catalog LEFT JOIN entries USING (path)
WHERE type_name = 'Report'
GROUP BY path
