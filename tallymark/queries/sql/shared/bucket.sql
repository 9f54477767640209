CASE WHEN $1 BETWEEN 0 AND 5 THEN '0-5' WHEN $1 BETWEEN 6 AND 27 THEN '6-27' WHEN $1 BETWEEN 28 AND 59 THEN '28-59'
    WHEN $1 >= 60 AND isfinite(CAST($1 AS double)) THEN '60+' END
