WITH contents AS (
    SELECT 'NOSTRO_GL' AS side, gl_id AS row_id, feed_file_name, loaded_at, @number(cash_amt) AS amount,
        [*COLUMNS(* EXCLUDE (gl_id, feed_file_name, loaded_at))] AS content
    FROM gl_feed
    UNION ALL
    SELECT 'NOSTRO_SWIFT', swift_id, feed_file_name, loaded_at, @number(amount),
        [*COLUMNS(* EXCLUDE (swift_id, feed_file_name, loaded_at))]
    FROM swift_feed
)
SELECT side, row_id, first(row_id) OVER copies AS original_id, row_number() OVER copies AS copy_no,
    feed_file_name IS NOT DISTINCT FROM first(feed_file_name) OVER copies AS same_file, amount
FROM contents
WINDOW copies AS (PARTITION BY side, content ORDER BY loaded_at, row_id)
QUALIFY copy_no > 1
