WITH @feed_rows
SELECT side, row_id, feed_file_name, loaded_at FROM feed_rows
