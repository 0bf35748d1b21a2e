SELECT date, count(*) AS transaction_count
FROM bank_transactions
WHERE date BETWEEN '2026-04-26' AND '2026-05-02'
GROUP BY date
