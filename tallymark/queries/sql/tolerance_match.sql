WITH @open_sides,
candidates AS (
    SELECT DISTINCT p.row_id AS gl_id, l.row_id AS swift_id, CAST(l.amount - p.amount AS decimal(28, 4)) AS difference
    FROM @cited(open_postings) p JOIN @cited(open_lines) l USING (account, pairing, ref)
    WHERE abs(l.amount - p.amount) <= 50
)
SELECT *, count(*) OVER (PARTITION BY gl_id) AS candidate_count
FROM candidates
QUALIFY row_number() OVER (PARTITION BY gl_id ORDER BY abs(difference), swift_id) = 1
