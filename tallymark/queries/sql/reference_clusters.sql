WITH RECURSIVE @feed_rows,
cited AS (SELECT DISTINCT side, row_id, ref FROM @cited(feed_rows) WHERE ref IS NOT NULL),
links AS MATERIALIZED (SELECT DISTINCT a.ref, b.ref AS other FROM cited a JOIN cited b USING (side, row_id)),
reached AS (
    SELECT ref, other FROM links
    UNION
    SELECT reached.ref, links.other FROM reached JOIN links ON links.ref = reached.other
),
clustered AS (
    SELECT side, row_id, min(other) AS cluster_ref
    FROM feed_rows LEFT JOIN cited USING (side, row_id) LEFT JOIN reached USING (ref)
    GROUP BY ALL
)
SELECT *, count(*) FILTER (side = 'NOSTRO_GL') OVER members AS gl_count,
    count(*) FILTER (side = 'NOSTRO_SWIFT') OVER members AS swift_count
FROM clustered
WINDOW members AS (PARTITION BY cluster_ref, if(cluster_ref IS NULL, side || row_id, NULL))
