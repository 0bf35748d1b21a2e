-- The entries that the next sync applies.
SELECT * FROM valid_entries SEMI JOIN unread USING (item_id, page_seq)
