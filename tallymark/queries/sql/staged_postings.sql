SELECT * FROM gl_feed
