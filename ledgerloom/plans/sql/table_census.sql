SELECT 'app_users' AS table_name, count(*) AS row_count FROM app_users
UNION ALL SELECT 'bank_links', count(*) FROM bank_links
UNION ALL SELECT 'bank_transactions', count(*) FROM bank_transactions
