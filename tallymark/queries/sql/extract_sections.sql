WITH @extracts, @sections(signed_items)
SELECT * FROM sections
