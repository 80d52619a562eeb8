-- One row per application, from its service principal with the smallest id.
SELECT * FROM directory_objects
WHERE object_type = 'servicePrincipal' AND app_id <> ''
QUALIFY id = min(id) OVER (PARTITION BY app_id)
