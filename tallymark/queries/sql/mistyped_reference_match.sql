-- DuckDB measures edits in bytes, so each pair's own alphabet is first mapped onto single-byte characters.
WITH @open_sides,
compared AS (
    SELECT p.row_id AS gl_id, l.row_id AS swift_id, p.ref_1 AS typed, l.ref_1 AS known,
        array_to_string(list_distinct(regexp_extract_all(p.ref_1 || l.ref_1, '(?s).')), '') AS alphabet,
        array_to_string([chr(CAST(code AS int)) FOR code IN range(1, 128)], '') AS bytes
    FROM open_postings p JOIN open_lines l USING (account, amount)
    WHERE @real(p.ref_1) IS NOT NULL AND @real(l.ref_1) IS NOT NULL
),
candidates AS (
    SELECT gl_id, swift_id,
        CAST(levenshtein(translate(typed, alphabet, bytes), translate(known, alphabet, bytes)) AS int) AS edit_distance
    FROM compared
)
SELECT *, count(*) OVER (PARTITION BY gl_id) AS candidate_count
FROM candidates
WHERE edit_distance IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY gl_id ORDER BY edit_distance, swift_id) = 1
