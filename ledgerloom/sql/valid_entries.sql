-- The feed entries that can be applied.
SELECT * EXCLUDE (problem) FROM feed_entries WHERE problem IS NULL
