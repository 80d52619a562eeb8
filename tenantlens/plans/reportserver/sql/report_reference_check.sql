WITH used AS (
    SELECT DISTINCT path, lower(entry) AS target
    FROM (SELECT path, unnest(uses) AS entry FROM report_catalog) WHERE entry IS NOT NULL
), judged AS (
    SELECT *, target NOT IN (SELECT lower(path) FROM report_catalog) AS is_broken,
           target IN (SELECT lower(path) FROM report_catalog WHERE type_name = 'DataSource')
               AS is_source
    FROM used
)
SELECT path, count(target) AS reference_count,
       count(*) FILTER (is_source) AS data_source_references,
       count(*) FILTER (is_broken) AS broken_count,
       coalesce(string_agg(target, ' | ' ORDER BY target) FILTER (is_broken), '') AS broken_paths,
       data_source_references > 0 AS rebind
FROM report_catalog LEFT JOIN judged USING (path)
WHERE type_name = 'Report'
GROUP BY path
