SELECT user_id, sum(total_spend)::DECIMAL(28, 2) AS total_spend,
       sum(transaction_count)::BIGINT AS transaction_count
FROM daily_spend
WHERE date BETWEEN '2026-04-26' AND '2026-05-02'
GROUP BY user_id
