WITH @items,
shown AS (SELECT *, if(side = 'NOSTRO_GL', entity_currency, currency) AS shown_currency FROM items)
SELECT i.side, i.row_id, if(count(o.row_id) > 0, 'Matched', 'Unmatched') AS match_status,
    count(o.row_id) AS counterpart_count, min(o.row_id) AS first_counterpart_id
FROM shown i LEFT JOIN shown o
    ON i.side <> o.side AND i.account = o.account AND i.amount = o.amount AND i.shown_currency = o.shown_currency
    AND (i.ref_1 = o.ref_1 OR i.ref_2 = o.ref_2 OR i.ref_3 = o.ref_3)
GROUP BY i.side, i.row_id
