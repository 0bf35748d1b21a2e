-- The transactions that have an owner, with their merchant label and month.
SELECT *, coalesce(nullif(merchant_name, ''), name) AS merchant, strftime(date, '%Y-%m') AS month
FROM bank_transactions JOIN account_owners USING (account_id)
