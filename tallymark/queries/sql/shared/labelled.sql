@items,
@cascade(items),
labelled AS (
    SELECT *, matching_rule = 'Unmatched' AS is_open,
        CASE matching_rule WHEN 'Rule 1' THEN ref_1 WHEN 'Rule 2' THEN ref_2 WHEN 'Rule 3' THEN ref_3 END AS match_ref
    FROM items_labelled
)
