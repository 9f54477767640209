WITH @feed_rows
SELECT side, row_id, account_key FROM feed_rows
