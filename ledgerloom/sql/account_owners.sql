-- The user whom each account belongs to.
SELECT account_id, user_id FROM bank_accounts JOIN bank_links USING (item_id)
