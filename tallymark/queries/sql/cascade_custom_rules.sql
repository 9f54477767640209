WITH @items,
after_strict AS (
    SELECT *, EXISTS (
        SELECT 1 FROM items o WHERE o.side <> i.side AND o.ref_1 = i.ref_1 AND o.account = i.account AND o.amount = i.amount
    ) AS is_strict
    FROM items i
),
after_external AS (
    SELECT *, NOT is_strict AND EXISTS (
        SELECT 1 FROM after_strict o WHERE o.side <> i.side AND o.ref_2 = i.ref_2 AND NOT o.is_strict
    ) AS is_external
    FROM after_strict i
)
SELECT side, row_id, CASE WHEN is_strict THEN 'Strict' WHEN is_external THEN 'External' WHEN EXISTS (
    SELECT 1 FROM after_external o
    WHERE o.side <> i.side AND o.account = i.account AND o.amount = i.amount AND o.value_date = i.value_date
        AND NOT o.is_strict AND NOT o.is_external
) THEN 'Same day' ELSE 'Unmatched' END AS matching_rule
FROM after_external i
