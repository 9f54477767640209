"""Reference implementations of corpus queries in DuckDB SQL. They follow the definitions directly and are not optimised for scale."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(body) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY body)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place + 1 : place + 5], ' ')
        FOR place IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM worded
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM held one JOIN held other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""

BENCHMARK_CONTAINMENT = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), sets AS (
    SELECT is_item, id, list_sort(list_distinct([
        array_to_string(words[place + 1 : place + 5], ' ')
        FOR place IN range(greatest(len(words) - 4, least(len(words), 1)))])) AS shingles
    FROM worded
), items AS (
    SELECT min(id) AS item_id, len(shingles) AS size, unnest(shingles) AS shingle
    FROM sets WHERE is_item GROUP BY shingles
), leaks AS (
    SELECT doc_id, item_id, count(*) / size AS share
    FROM (SELECT id AS doc_id, unnest(shingles) AS shingle FROM sets WHERE NOT is_item) JOIN items USING (shingle)
    GROUP BY doc_id, item_id, size
    HAVING share >= 0.75
)
SELECT doc_id, count(share) > 0 AS contaminated, count(item_id) AS n_items,
    coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""
