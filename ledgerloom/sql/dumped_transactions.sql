-- The dump's transactions in the ledger's types.
SELECT line_id, line_key AS transaction_id, f['account_id'] AS account_id, f['name'] AS name,
       f['merchant_name'] AS merchant_name, TRY_CAST(f['amount'] AS DECIMAL(18, 4)) AS amount,
       TRY_CAST(f['date'] AS DATE) AS date, f['pending'] = '1' AS pending,
       f['iso_currency_code'] AS iso_currency_code,
       f['unofficial_currency_code'] AS unofficial_currency_code
FROM first_valid_lines
WHERE table_name = 'bank_transactions'
