WITH held(table_name, line_key) AS (
    SELECT 'app_users', user_id FROM app_users
    UNION ALL SELECT 'user_profiles', user_id FROM user_profiles
    UNION ALL SELECT 'bank_links', item_id FROM bank_links
    UNION ALL SELECT 'bank_accounts', account_id FROM bank_accounts
    UNION ALL SELECT 'bank_transactions', transaction_id FROM bank_transactions
    UNION ALL SELECT 'sync_state', item_id FROM sync_state
), judged AS (
    SELECT table_name, CASE
        WHEN line_id IN (SELECT line_id FROM dump_faults) OR outcome = 'id_clash' THEN 'rejected'
        WHEN outcome = 'inserted' THEN 'inserted'
        WHEN outcome = 'email_exists' OR held.line_key IS NOT NULL
            OR line_id NOT IN (SELECT line_id FROM first_valid_lines) THEN 'skipped'
        WHEN table_name IN ('user_profiles', 'bank_links') AND f['user_id'] IN (
            SELECT user_id FROM dumped_users WHERE outcome = 'id_clash') THEN 'rejected'
        WHEN table_name = 'user_profiles' AND line_key NOT IN (
            SELECT user_id FROM app_users
            UNION SELECT user_id FROM dumped_users WHERE outcome = 'inserted') THEN 'rejected'
        ELSE 'inserted' END AS fate
    FROM dump_lines LEFT JOIN dumped_users USING (line_id)
    LEFT JOIN held USING (table_name, line_key)
    UNION ALL SELECT table_name, 'stored' FROM held
)
SELECT table_name, count(*) FILTER (fate <> 'stored') AS source_rows,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'skipped') AS skipped,
       count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate IN ('stored', 'inserted')) AS target_rows
FROM unnest(['app_users', 'user_profiles', 'bank_links', 'bank_accounts', 'bank_transactions',
             'sync_state']) core(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
