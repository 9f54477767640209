WITH @extracts, @sections(dollar_items)
SELECT * RENAME (account AS account_number) FROM sections
