-- Every landed API page with its outcome, envelope and records.
WITH parsed AS (
    SELECT file_id, source, fetched_at, http_status,
           CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS document
    FROM landed_files
    WHERE source IN ('workspaces', 'items', 'capacities', 'refreshables', 'signIns',
                     'directoryAudits')
), opened AS (
    SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                   WHEN json_type(document) = 'OBJECT' THEN 'ok'
                   ELSE 'malformed' END AS outcome,
           [e FOR e IN ['value', 'workspaces', 'itemEntities', 'items', 'capacities']
              IF json_array_length(document, '$.' || e) > 0][1] AS envelope
    FROM parsed
)
SELECT file_id, source, fetched_at, outcome, envelope,
       json_extract(json_extract(document, '$.' || envelope), '$[*]') AS records
FROM opened
