queued_$1 AS (
    SELECT *, row_number() OVER (PARTITION BY side, ref_$1, dc_amount, currency ORDER BY value_date NULLS LAST, row_id) AS k
    FROM free_$1
),
pairs_$1 AS MATERIALIZED (
    SELECT p.row_id AS gl_id, l.row_id AS swift_id, 'Rule $1' AS matching_rule, dc_amount, currency, p.account,
        l.entry_day - p.value_date AS lag
    FROM queued_$1 p JOIN queued_$1 l USING (ref_$1, dc_amount, currency, k)
    WHERE p.side = 'NOSTRO_GL' AND l.side = 'NOSTRO_SWIFT'
),
left_by_$1 AS MATERIALIZED (
    SELECT * FROM free_$1
    WHERE if(side = 'NOSTRO_GL', row_id NOT IN (SELECT gl_id FROM pairs_$1), row_id NOT IN (SELECT swift_id FROM pairs_$1))
)
