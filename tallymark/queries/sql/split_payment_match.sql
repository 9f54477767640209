WITH @labelled
SELECT pairing, account, ref AS shared_ref,
    count(*) FILTER (side = 'NOSTRO_GL') AS gl_count, count(*) FILTER (side = 'NOSTRO_SWIFT') AS swift_count,
    min(row_id) FILTER (side = 'NOSTRO_GL') AS first_gl_id, min(row_id) FILTER (side = 'NOSTRO_SWIFT') AS first_swift_id,
    CAST(sum(i.amount) FILTER (side = 'NOSTRO_GL') AS decimal(28, 4)) AS amount
FROM @cited(labelled) i
WHERE is_open AND account IS NOT NULL AND i.amount IS NOT NULL AND ref IS NOT NULL
GROUP BY pairing, account, ref
HAVING (gl_count = 1 AND swift_count > 1 OR swift_count = 1 AND gl_count > 1)
    AND sum(if(side = 'NOSTRO_GL', i.amount, -i.amount)) = 0
