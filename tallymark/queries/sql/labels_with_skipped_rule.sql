WITH @items,
stripped AS (SELECT * REPLACE (CAST(NULL AS varchar) AS ref_2) FROM items),
@cascade(stripped)
SELECT side, row_id, matching_rule FROM stripped_labelled
