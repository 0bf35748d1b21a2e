SELECT user_id, bank_transactions.* FROM bank_transactions JOIN account_owners USING (account_id)
