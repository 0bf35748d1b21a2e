SELECT nullif(COLUMNS(['user_id']), ''), nullif(COLUMNS(['account_id']), ''), id,
       nullif(COLUMNS(['item_id', 'name', 'official_name', 'type', 'subtype', 'mask']), ''),
       current_balance, available_balance, nullif(COLUMNS(['iso_currency_code']), '')
FROM bank_accounts JOIN account_owners USING (account_id)
