SELECT user_id, item_id, id FROM bank_links
