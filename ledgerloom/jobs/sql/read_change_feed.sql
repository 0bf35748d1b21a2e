SELECT * EXCLUDE (turn) FROM feed_entries
