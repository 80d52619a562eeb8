WITH RECURSIVE edges AS (
    SELECT DISTINCT used.path AS tail, item.path AS head
    FROM (SELECT path, unnest(uses) AS entry FROM report_catalog) item
    JOIN report_catalog used ON lower(used.path) = lower(entry)
), reached(source_path, item_path, hops) USING KEY (source_path, item_path) AS (
    SELECT path, path, 0 FROM report_catalog WHERE type_name = 'DataSource'
    UNION ALL
    SELECT DISTINCT r.source_path, head, r.hops + 1
    FROM reached r JOIN edges ON tail = r.item_path
    ANTI JOIN recurring.reached seen ON seen.source_path = r.source_path AND seen.item_path = head
)
SELECT source_path, item_path, type_name, hops,
       coalesce(list_count(subscriptions), 0) AS subscription_count,
       (SELECT count(*) FROM report_executions e WHERE e.item_path = c.path) AS runs
FROM reached JOIN report_catalog c ON c.path = item_path
WHERE hops > 0
