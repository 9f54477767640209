WITH @items
SELECT row_id AS gl_id, account_name, account_currency, account_number, swift_code, country, dr_cr, dc_amount
FROM items
WHERE side = 'NOSTRO_GL' AND coalesce(currency, 'USD') = 'USD'
