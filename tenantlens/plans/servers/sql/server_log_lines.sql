SELECT path, fetched_at, file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (SELECT *, string_split(body, chr(10)) AS lines FROM landed_files WHERE source = 'serverLog')
