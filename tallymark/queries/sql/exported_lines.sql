SELECT * EXCLUDE (loaded_at) FROM swift_feed
