SELECT *, record->>'$.id' AS id
FROM (
    SELECT source, fetched_at, file_id, generate_subscripts(records, 1) AS position,
           unnest(records) AS record
    FROM {{landed_pages}}
)
