WITH @labelled,
normalized AS (
    SELECT *, upper(regexp_replace(ref, '[^A-Za-z0-9]', '', 'g')) AS normalized_ref FROM @cited(labelled) WHERE is_open
),
candidates AS (
    SELECT p.row_id AS gl_id, l.row_id AS swift_id, pairing, normalized_ref
    FROM normalized p JOIN normalized l USING (account, amount, pairing, normalized_ref)
    WHERE p.side = 'NOSTRO_GL' AND l.side = 'NOSTRO_SWIFT' AND normalized_ref NOT IN ('', 'NONREF')
)
SELECT *, count(DISTINCT swift_id) OVER (PARTITION BY gl_id) AS candidate_count
FROM candidates
QUALIFY row_number() OVER (PARTITION BY gl_id ORDER BY pairing, swift_id) = 1
