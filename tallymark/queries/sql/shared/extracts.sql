extracts AS (
    SELECT 'NOSTRO_GL' AS side, item_id, account_number AS account, entity_currency AS currency,
        settle_date AS value_date, account_name, cash_amt AS amount_text
    FROM gl_extract
    UNION ALL
    SELECT 'NOSTRO_SWIFT', item_id, nostro_account, account_currency, value_date, account_name, amount FROM swift_extract
),
signed_items AS (
    SELECT *, if(@number(amount_text) < 0, 'Dr', 'Cr') AS dr_cr, abs(@number(amount_text)) AS amount, account AS name_key
    FROM extracts
),
dollar_items AS (SELECT * FROM signed_items WHERE currency = 'USD')
