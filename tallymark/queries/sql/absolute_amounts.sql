WITH @feed_rows
SELECT side, row_id, dc_amount FROM feed_rows
