SELECT date, count(*) AS transaction_count
FROM bank_transactions
WHERE date >= '2026-04-14'
GROUP BY date
ORDER BY date DESC
LIMIT 20
