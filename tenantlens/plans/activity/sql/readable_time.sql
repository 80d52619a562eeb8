-- The time in the column "text", if it is written exactly as the services write it.
CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ?')
          AND text NOT LIKE '0000%'
     THEN try_strptime(rtrim(text, 'Z'), '%Y-%m-%dT%H:%M:%S') END
