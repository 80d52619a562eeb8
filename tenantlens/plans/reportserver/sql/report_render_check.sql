WITH renders AS (
    SELECT log_entry_id, coalesce(item_path, '') AS path,
           coalesce(nullif(render_format, ''), 'PDF') AS render_format,
           [regexp_extract(piece, '(?s)^([^=]+)=(.+)$', ['name', 'value'])
            FOR piece IN string_split(coalesce(report_parameters, ''), ';')] AS parameters,
           CASE WHEN status IS DISTINCT FROM 'rsSuccess' THEN coalesce(status, 'No status')
                WHEN coalesce(byte_count, 0) <= 0 THEN 'Empty response' END AS error
    FROM report_executions WHERE item_action = 'Render'
)
SELECT log_entry_id, render_format,
       replace(ltrim(path, '/'), '/', '_') || '.' || render_format AS output_name,
       concat('https://reports.example/ReportServer?',
              array_to_string([if(contains(':/?#[]@!$&''()*+,;=', c), c, url_encode(c))
                               FOR c IN regexp_extract_all(path, '(?s).')], ''),
              '&rs:Format=', render_format, '&rs:Command=Render',
              array_to_string(['&' || p.name || '=' || url_encode(p.value)
                               FOR p IN parameters IF p.name <> ''], '')) AS url,
       if(error IS NULL, 'OK', 'KO') AS verdict, error
FROM renders
