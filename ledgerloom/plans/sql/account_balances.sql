SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY type, subtype NULLS LAST, name, account_id
       )::INT AS position,
       bank_accounts.* EXCLUDE (id, item_id)
FROM bank_accounts JOIN bank_links USING (item_id)
