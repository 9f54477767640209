WITH @open_sides, @verdicts,
proposals AS (
    SELECT *, count(*) OVER (PARTITION BY gl_id) = 1 AND count(*) OVER (PARTITION BY swift_id) = 1 AS is_applied
    FROM verdicts
    WHERE accepted AND gl_id IN (SELECT row_id FROM open_postings) AND swift_id IN (SELECT row_id FROM open_lines)
),
members AS (
    SELECT 'NOSTRO_GL' AS side, gl_id AS row_id, swift_id AS other_id, * FROM proposals
    UNION ALL
    SELECT 'NOSTRO_SWIFT', swift_id, gl_id, * FROM proposals
)
SELECT DISTINCT side, row_id,
    CASE WHEN NOT is_open THEN 'automatic' WHEN is_applied THEN 'manual' WHEN NOT is_applied THEN 'conflict' ELSE 'open' END
        AS resolution,
    if(is_applied, other_id, NULL) AS counterpart_id, if(is_applied, review_id, NULL) AS review_id
FROM labelled LEFT JOIN members USING (side, row_id)
