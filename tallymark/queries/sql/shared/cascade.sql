$1_first AS MATERIALIZED (
    SELECT *, EXISTS (
        SELECT 1 FROM $1 o
        WHERE o.side <> i.side AND o.ref_1 = i.ref_1 AND o.dc_amount = i.dc_amount AND o.currency = i.currency
    ) AS by_1
    FROM $1 i
),
$1_second AS MATERIALIZED (
    SELECT *, NOT by_1 AND EXISTS (
        SELECT 1 FROM $1_first o
        WHERE o.side <> i.side AND o.ref_2 = i.ref_2 AND o.dc_amount = i.dc_amount AND o.currency = i.currency
            AND NOT o.by_1
    ) AS by_2
    FROM $1_first i
),
$1_labelled AS MATERIALIZED (
    SELECT *, CASE WHEN by_1 THEN 'Rule 1' WHEN by_2 THEN 'Rule 2' WHEN EXISTS (
        SELECT 1 FROM $1_second o
        WHERE o.side <> i.side AND o.ref_3 = i.ref_3 AND o.dc_amount = i.dc_amount AND o.currency = i.currency
            AND NOT o.by_1 AND NOT o.by_2
    ) THEN 'Rule 3' ELSE 'Unmatched' END AS matching_rule
    FROM $1_second i
)
