WITH named AS (
    SELECT regexp_extract(path, '(?s)^(.*/)?') AS folder, path[length(folder) + 1:] AS name,
           regexp_extract(name, '(?s)^(.+)_([0-9]{8})_([0-9]{1,18})\.[^.]+$',
                          ['database', 'day', 'number']) AS parts,
           try_strptime(parts['day'], '%Y%m%d')::DATE AS day,
           CASE WHEN damage IS NOT NULL THEN intact_copy
                WHEN checked.size_bytes > 0 THEN path END AS source
    FROM {{backup_folder_check}} checked LEFT JOIN {{backup_damage_report}} USING (path)
), databases AS (
    SELECT folder, coalesce(nullif(parts['database'], ''), name) AS database_name,
           count(*) AS generations, count(source) AS restorable, max(day) AS latest_backup,
           max(day) FILTER (source IS NOT NULL) AS recovery_point,
           first(source ORDER BY day DESC NULLS LAST,
                                 try_cast(parts['number'] AS BIGINT) DESC NULLS LAST, source DESC)
               FILTER (source IS NOT NULL) AS restore_from
    FROM named GROUP BY 1, 2
)
SELECT *, DATE '2026-04-01' - recovery_point AS days_at_risk,
       CASE WHEN restorable = 0 THEN 'lost'
            WHEN recovery_point IS DISTINCT FROM latest_backup THEN 'latest_damaged'
            WHEN restorable < 2 THEN 'too_few'
            ELSE 'ok' END AS finding
FROM databases
