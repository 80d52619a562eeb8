WITH inventory AS {{tenant_inventory_export}},
hosted AS (
    SELECT c.id AS capacity, w.id AS workspace_id
    FROM inventory c JOIN inventory w ON lower(w.capacity_id) = lower(c.id)
    WHERE c.source = 'capacities' AND w.source = 'workspaces'
), recent AS (
    SELECT capacity, workspace_id, actor FROM hosted JOIN {{clean_events}} e USING (workspace_id)
    WHERE event_date >= DATE '2026-03-02'
)
SELECT id AS capacity_id, name, sku,
       (SELECT count(*) FROM hosted WHERE capacity = c.id) AS workspaces,
       (SELECT count(*) FROM hosted JOIN inventory i USING (workspace_id)
        WHERE capacity = c.id AND i.source = 'items') AS item_count,
       (SELECT count(*) FROM recent WHERE capacity = c.id) AS events_30d,
       (SELECT count(DISTINCT actor) FROM recent WHERE capacity = c.id AND actor <> '')
           AS users_30d,
       (SELECT count(*) FROM hosted h ANTI JOIN recent USING (workspace_id) WHERE h.capacity = c.id)
           AS dormant_workspaces
FROM inventory c
WHERE source = 'capacities'
