WITH @feed_rows
SELECT side, row_id, amount_text, amount FROM feed_rows
