WITH payments AS (
    SELECT o.user_id, coalesce(category, 'Uncategorized') AS category, date, amount
    FROM synced_ledger JOIN account_owners o USING (account_id)
    LEFT JOIN category_rules r
        ON r.user_id = o.user_id AND r.merchant = coalesce(nullif(merchant_name, ''), name)
    WHERE amount > 0 AND NOT pending
)
SELECT user_id, category, strftime(date, '%Y-%m') AS month, target,
       round(sum(amount), 2)::DECIMAL(28, 2) AS total_spend, count(*) AS transaction_count
FROM payments JOIN budgets USING (user_id, category)
GROUP BY ALL
HAVING sum(amount) > target
