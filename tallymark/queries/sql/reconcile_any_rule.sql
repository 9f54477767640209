WITH @items, @any_rule
SELECT side, row_id, account_name, account_currency, account_number, swift_code, country, dr_cr, dc_amount, match_status
FROM with_status
