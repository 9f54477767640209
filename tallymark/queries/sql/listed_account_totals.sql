WITH @directed_items, @sections(directed_items)
SELECT account, COLUMNS('^total_') FROM sections WHERE line_no = 1
