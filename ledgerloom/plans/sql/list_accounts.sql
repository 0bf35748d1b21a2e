SELECT user_id, bank_accounts.* FROM bank_accounts JOIN bank_links USING (item_id)
