WITH entries AS (
    SELECT DISTINCT source, lower(trim(line, ' ' || chr(9) || chr(13))) AS entry
    FROM (SELECT source, unnest(string_split(body, chr(10))) AS line
          FROM landed_files WHERE source IN ('serverList', 'portalRegister'))
), addresses AS (
    SELECT entry AS server,
           unnest(['https://' || entry || '/reports', 'https://' || entry || '/reportserver',
                   'http://' || entry || '/reports', 'http://' || entry || '/reportserver']) AS url
    FROM entries WHERE source = 'serverList' AND entry <> ''
), latest AS (
    SELECT lower(path) AS url, fetched_at, http_status, lower(coalesce(body, '')) AS page
    FROM landed_files WHERE source = 'probe'
    QUALIFY row_number() OVER (PARTITION BY lower(path) ORDER BY fetched_at DESC, file_id DESC) = 1
)
SELECT server, url, fetched_at AS checked_at, http_status,
       coalesce(http_status BETWEEN 200 AND 299, false) AS reachable,
       reachable AND regexp_matches(page, 'report server|pbirs') AS likely_portal,
       reachable AND contains(page, '<title>') AS title_match,
       likely_portal AND url NOT IN (SELECT entry FROM entries WHERE source = 'portalRegister')
           AS undocumented
FROM addresses LEFT JOIN latest USING (url)
