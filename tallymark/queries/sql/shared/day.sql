CASE WHEN regexp_full_match($1, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}') AND $1 NOT LIKE '%0000%'
    THEN CAST(try_strptime($1, ['%Y-%m-%d', '%d/%m/%Y']) AS date) END
