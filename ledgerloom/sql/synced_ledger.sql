-- The transactions after the next sync, without row ids.
SELECT transaction_id, account_id, name, merchant_name, amount, date, pending, iso_currency_code,
       unofficial_currency_code
FROM (SELECT *, 0 AS turn, 'stored' AS op FROM bank_transactions
      UNION ALL BY NAME SELECT * FROM unread_entries)
QUALIFY turn = max(turn) OVER (PARTITION BY transaction_id) AND op <> 'removed'
