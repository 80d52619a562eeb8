WITH named AS (
    SELECT path, checked.status,
           regexp_extract(path, '(?s)^(.*/)?') AS folder, path[length(folder) + 1:] AS name,
           regexp_extract(name, '(?s)^(.+)_([0-9]{8})_([0-9]{1,18})\.[^.]+$',
                          ['database', 'day', 'number']) AS parts,
           coalesce(nullif(parts['database'], ''), name) AS database_name,
           try_strptime(parts['day'], '%Y%m%d')::DATE AS day,
           CASE WHEN damage IS NOT NULL THEN intact_copy
                WHEN checked.size_bytes > 0 THEN path END AS source
    FROM {{backup_folder_check}} checked LEFT JOIN {{backup_damage_report}} USING (path)
), restorable AS (
    SELECT *, row_number() OVER newest_first AS place, lag(day) OVER newest_first AS next_day
    FROM named WHERE source IS NOT NULL AND day IS NOT NULL
    WINDOW newest_first AS (PARTITION BY folder, database_name
                            ORDER BY day DESC, parts['number']::BIGINT DESC, source DESC, path DESC)
), needed AS (
    SELECT path, source,
           CASE WHEN place <= 2 THEN 'newest'
                WHEN day >= '2026-03-26' AND day < next_day THEN 'daily'
                WHEN day >= '2026-03-09' AND day < date_trunc('week', next_day) THEN 'weekly'
                WHEN day >= '2026-02-01' AND day < date_trunc('month', next_day) THEN 'monthly'
           END AS claim
    FROM restorable WHERE claim IS NOT NULL
), judged AS (
    SELECT named.path, database_name, day,
           CASE WHEN status NOT IN ('new', 'unchanged') THEN 'unverified'
                WHEN claim IS NOT NULL THEN claim
                WHEN named.path IN (SELECT source FROM needed) THEN 'stand_in'
                WHEN day IS NULL THEN 'undated'
                WHEN named.source IS NULL THEN 'empty'
                ELSE 'expired' END AS reason
    FROM named LEFT JOIN needed ON needed.path = named.path WHERE status <> 'missing'
)
SELECT path, database_name, day AS backup_date, reason NOT IN ('expired', 'empty') AS keep, reason
FROM judged
