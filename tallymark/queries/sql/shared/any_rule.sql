kept AS (
    SELECT *, if(side = 'NOSTRO_GL', entity_currency, currency) AS shown_currency
    FROM items
    WHERE (amount IS NOT NULL OR amount_text IS NULL) AND (currency = 'USD' OR side = 'NOSTRO_GL' AND currency IS NULL)
),
with_status AS (
    SELECT i.*, if(o.row_id IS NULL, 'Unmatched', 'Matched') AS match_status
    FROM kept i LEFT JOIN kept o
        ON i.side <> o.side AND i.account = o.account AND i.shown_currency = o.shown_currency
        AND i.amount_text = o.amount_text AND (i.ref_1 = o.ref_1 OR i.ref_2 = o.ref_2 OR i.ref_3 = o.ref_3)
)
