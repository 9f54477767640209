WITH cells AS (
    SELECT 'gl_feed' AS table_name, column_name, text
    FROM gl_feed UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (gl_id, loaded_at))))
    UNION ALL
    SELECT 'swift_feed', column_name, text
    FROM swift_feed UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (swift_id, loaded_at))))
    UNION ALL
    SELECT 'account_mapping', column_name, text
    FROM account_mapping UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (mapping_id))))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(*) FILTER (text = '') AS empty_count, count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_count,
    count(DISTINCT text) AS distinct_count, CAST(max(length(text)) AS int) AS max_length,
    first(text ORDER BY uses DESC, text) AS top_value, max(uses) AS top_count
FROM (SELECT *, count(text) OVER (PARTITION BY table_name, column_name, text) AS uses FROM cells)
GROUP BY table_name, column_name
