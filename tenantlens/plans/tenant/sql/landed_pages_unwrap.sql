SELECT file_id, source, fetched_at, outcome, envelope, coalesce(len(records), 0) AS record_count,
       coalesce(len([r FOR r IN records IF coalesce(r->>'$.id', '') = '']), 0) AS records_without_id
FROM {{landed_pages}}
