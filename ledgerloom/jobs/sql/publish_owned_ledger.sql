SELECT transaction_id, user_id, item_id, account_id, type AS account_type, merchant, month, date,
       amount, pending, amount > 0 AND NOT pending AS is_spend
FROM owned JOIN bank_accounts USING (account_id)
