WITH orphans(table_name, missing_key, row_key, amount, pending) AS (
    SELECT 'bank_transactions', account_id, transaction_id, amount, pending
    FROM bank_transactions ANTI JOIN bank_accounts USING (account_id)
    UNION ALL
    SELECT 'bank_accounts', item_id, account_id, amount, pending
    FROM bank_accounts LEFT JOIN bank_transactions USING (account_id)
    ANTI JOIN bank_links USING (item_id)
    UNION ALL
    SELECT 'bank_links', user_id, item_id, amount, pending
    FROM bank_links LEFT JOIN bank_accounts USING (item_id)
    LEFT JOIN bank_transactions USING (account_id) ANTI JOIN app_users USING (user_id)
    UNION ALL
    SELECT 'sync_state', item_id, item_id, NULL, NULL
    FROM sync_state ANTI JOIN bank_links USING (item_id)
    UNION ALL
    SELECT 'user_profiles', user_id, user_id, NULL, NULL
    FROM user_profiles ANTI JOIN app_users USING (user_id)
)
SELECT table_name, missing_key, count(DISTINCT row_key) AS row_count,
       count(amount) AS transaction_count,
       round(sum(if(amount > 0 AND NOT pending, amount, 0)), 2)::DECIMAL(28, 2) AS posted_spend
FROM orphans
GROUP BY ALL
