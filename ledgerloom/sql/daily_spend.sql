-- Each user's rounded total for each day with spend.
SELECT user_id, date, round(sum(amount), 2)::DECIMAL(28, 2) AS total_spend,
       count(*) AS transaction_count
FROM spend
GROUP BY ALL
