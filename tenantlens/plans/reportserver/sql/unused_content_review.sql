WITH RECURSIVE items AS (
    SELECT path, type_name, size_bytes, last_render,
           greatest(last_render, creation_date) >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AS is_live
    FROM report_catalog LEFT JOIN (
        SELECT item_path AS path, max(time_start) AS last_render
        FROM report_executions WHERE item_action = 'Render' GROUP BY 1
    ) USING (path)
), needs(path, needed_path) AS (
    SELECT path, parent_path FROM report_catalog
    UNION
    SELECT u.path, c.path
    FROM (SELECT path, unnest(uses) AS used FROM report_catalog) u
    JOIN report_catalog c ON lower(c.path) = lower(u.used)
), kept(path) AS (
    SELECT path FROM items WHERE is_live
    UNION
    SELECT needed_path FROM kept JOIN needs USING (path)
)
SELECT path, type_name, size_bytes, last_render,
       CASE WHEN is_live THEN 'live'
            WHEN path IN (FROM kept) THEN 'needed'
            ELSE 'unused' END AS state
FROM items
