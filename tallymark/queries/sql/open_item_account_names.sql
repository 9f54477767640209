WITH @directed_items, @sections(directed_items)
SELECT account, account_name FROM sections WHERE line_no = 1
