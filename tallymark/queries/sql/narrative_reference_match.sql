WITH @open_sides,
spoken AS (SELECT row_id, account, amount, unnest(@words(narrative)) AS word FROM open_lines),
candidates AS (
    SELECT DISTINCT p.row_id AS gl_id, l.row_id AS swift_id, coalesce(p.amount = l.amount, false) AS same_amount
    FROM @cited(open_postings) p JOIN spoken l ON l.account = p.account AND l.word = upper(p.ref)
    WHERE regexp_full_match(p.ref, '[A-Za-z0-9]+')
)
SELECT *, count(*) OVER (PARTITION BY gl_id) AS candidate_count
FROM candidates
QUALIFY row_number() OVER (PARTITION BY gl_id ORDER BY same_amount DESC, swift_id) = 1
