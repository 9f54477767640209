SELECT * EXCLUDE (loaded_at) FROM gl_feed
