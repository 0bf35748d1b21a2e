SELECT user_id, strftime(date, '%Y-%m') AS month,
       round(sum(amount), 2)::DECIMAL(28, 2) AS total_spend, count(*) AS transaction_count
FROM synced_ledger JOIN account_owners USING (account_id)
WHERE amount > 0 AND NOT pending
GROUP BY ALL
