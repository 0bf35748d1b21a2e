-- Each link with its saved place in the feed.
SELECT item_id, user_id, transactions_cursor, last_page_seq,
       coalesce(transactions_cursor, '') = '' OR last_page_seq IS NULL AS from_start
FROM bank_links LEFT JOIN sync_state USING (item_id)
