WITH stored(table_name, row_key, sub_key, user_id) AS (
    SELECT 'app_users', user_id, '', user_id FROM app_users
    UNION ALL SELECT 'user_profiles', user_id, '', user_id FROM user_profiles
    UNION ALL SELECT 'category_rules', user_id, merchant, user_id FROM category_rules
    UNION ALL SELECT 'budgets', user_id, category, user_id FROM budgets
    UNION ALL SELECT 'bank_links', item_id, '', user_id FROM bank_links
    UNION ALL SELECT 'sync_state', item_id, '', user_id
    FROM sync_state LEFT JOIN bank_links USING (item_id)
    UNION ALL SELECT 'bank_accounts', account_id, '', user_id
    FROM bank_accounts LEFT JOIN bank_links USING (item_id)
    UNION ALL SELECT 'bank_transactions', transaction_id, '', user_id
    FROM bank_transactions LEFT JOIN account_owners USING (account_id)
)
SELECT * FROM stored
WHERE user_id IS NULL OR user_id IN (
    SELECT user_id FROM app_users EXCEPT SELECT user_id FROM user_requests WHERE kind = 'delete')
