list_distinct([upper(word) FOR word IN regexp_extract_all($1, '[A-Za-z0-9]+')])
