tried_$1 AS MATERIALIZED (
    SELECT *, [ref_1, ref_2, ref_3][CAST(rule_order[$1] AS int)] AS ref FROM before_$1
),
after_$1 AS (
    SELECT * EXCLUDE (ref) REPLACE (coalesce(label, CASE WHEN EXISTS (
        SELECT 1 FROM tried_$1 o
        WHERE o.label IS NULL AND o.rule_order = i.rule_order AND o.side <> i.side AND o.ref = i.ref
            AND o.dc_amount = i.dc_amount AND o.currency = i.currency
    ) THEN 'Rule ' || rule_order[$1] END) AS label)
    FROM tried_$1 i
)
