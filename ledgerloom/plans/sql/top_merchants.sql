SELECT user_id, position, merchant, total_spend, transaction_count
FROM ranked_merchants
WHERE position <= 10
