WITH parsed AS (
    SELECT path, regexp_extract(
        line,
        '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) \S+ Backup class=32 subclass=(1|2) database=(\S+)$',
        ['stamp', 'kind', 'name']) AS e
    FROM {{server_log_lines}}
), events AS (
    SELECT DISTINCT path, e.name AS database_name, e.kind,
           try_strptime(e.stamp, '%Y-%m-%d %H:%M:%S') AS moment
    FROM parsed WHERE moment IS NOT NULL
)
SELECT path, database_name, moment AS started_at, lead(moment) OVER in_order AS next_start
FROM events
WINDOW in_order AS (PARTITION BY path, database_name ORDER BY moment, kind)
QUALIFY kind = '1' AND lead(kind) OVER in_order IS DISTINCT FROM '2'
