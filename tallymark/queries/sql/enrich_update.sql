WITH @items
SELECT side, row_id, account_name, account_currency, account_number, swift_code, country, dr_cr, dc_amount FROM items
