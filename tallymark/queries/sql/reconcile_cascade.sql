WITH @items,
mapped AS (
    SELECT f.*, m.mapping_id, if(f.side = 'NOSTRO_GL', m.account_number, f.account_key) AS account, m.account_name,
        m.account_currency AS currency, m.swift_code, m.country
    FROM feed_rows f LEFT JOIN mapping_keys m ON f.side = m.side AND f.account_key = m.account_key
    WHERE f.side = 'NOSTRO_SWIFT' OR amount IS NOT NULL OR amount_text IS NULL
),
@cascade(mapped)
SELECT side, row_id, mapping_id, account, account_name, currency AS account_currency, swift_code, country, amount,
    if(amount < 0, 'Dr', 'Cr') AS dr_cr, dc_amount, matching_rule
FROM mapped_labelled
