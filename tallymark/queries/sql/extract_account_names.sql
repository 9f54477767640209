WITH @extracts, @sections(dollar_items)
SELECT account, account_name FROM sections WHERE line_no = 1
