SELECT min(date) AS earliest, max(date) AS latest, count(*) AS transaction_count
FROM bank_transactions
