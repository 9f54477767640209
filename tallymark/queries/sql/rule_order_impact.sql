WITH @labelled,
before_1 AS (
    SELECT side, ref_1, ref_2, ref_3, dc_amount, currency, matching_rule AS usual, CAST(NULL AS varchar) AS label,
        unnest(['123', '132', '213', '231', '312', '321']) AS rule_order
    FROM labelled
),
@rule_in_place(1),
before_2 AS (FROM after_1),
@rule_in_place(2),
before_3 AS (FROM after_2),
@rule_in_place(3)
SELECT rule_order, side, coalesce(label, 'Unmatched') AS matching_rule, count(*) AS item_count,
    coalesce(sum(dc_amount), 0) AS dc_amount, count(*) FILTER (coalesce(label, 'Unmatched') <> usual) AS moved_count
FROM after_3
GROUP BY ALL
