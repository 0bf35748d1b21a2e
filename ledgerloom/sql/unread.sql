-- The pages that lie beyond their link's cursor.
SELECT landed_pages.*, user_id
FROM landed_pages JOIN link_cursors USING (item_id)
WHERE from_start OR page_seq > last_page_seq
