SELECT user_id, category, round(sum(amount), 2)::DECIMAL(28, 2) AS total_spend,
       count(*) AS transaction_count
FROM categorized_spend
GROUP BY ALL
