WITH objects AS (
    SELECT source, state, coalesce(if(source = 'capacities', sku, type), '') AS kind
    FROM {{tenant_inventory_export}}
)
SELECT source, grouping(kind) = 1 AS is_total, coalesce(kind, '') AS object_type,
       count(*) AS objects, count(*) FILTER (state ILIKE 'active') AS active_objects,
       count(DISTINCT kind) AS distinct_types
FROM objects
GROUP BY source, ROLLUP (kind)
