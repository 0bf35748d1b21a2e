SELECT a.type AS account_type, coalesce(t.iso_currency_code, 'unknown') AS currency,
       count(DISTINCT user_id) AS user_count, count(DISTINCT account_id) AS account_count,
       round(sum(amount), 2)::DECIMAL(28, 2) AS total_spend, count(*) AS transaction_count,
       max(amount) AS largest_amount
FROM spend t JOIN bank_accounts a USING (account_id)
WHERE amount >= 100
GROUP BY ALL
