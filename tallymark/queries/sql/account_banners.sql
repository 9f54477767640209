WITH @directed_items, @sections(directed_items)
SELECT account, banner FROM sections WHERE line_no = 1
