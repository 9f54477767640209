WITH @directed_items, @sections(directed_items)
SELECT * RENAME (account AS gl_number, amount AS dc_amount) FROM sections
