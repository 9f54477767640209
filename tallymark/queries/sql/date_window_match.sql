WITH @open_sides,
candidates AS (
    SELECT p.row_id AS gl_id, l.row_id AS swift_id, CAST(l.value_date - p.value_date AS int) AS day_gap
    FROM open_postings p JOIN open_lines l USING (account, amount)
    WHERE amount <> 0 AND abs(l.value_date - p.value_date) <= 3
)
SELECT *, count(*) OVER (PARTITION BY gl_id) AS candidate_count
FROM candidates
QUALIFY row_number() OVER (PARTITION BY gl_id ORDER BY abs(day_gap), swift_id) = 1
