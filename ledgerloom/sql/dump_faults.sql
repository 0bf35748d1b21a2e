-- The breaches that a dumped line shows by itself.
WITH rules(table_name, required, typed) AS (VALUES
    ('app_users', ['user_id', 'email'], ['created_at']),
    ('user_profiles', ['user_id'],
     ['monthly_income', 'savings_goal_amount', 'savings_goal_date', 'debt_payoff_goal',
      'updated_at']),
    ('bank_links', ['item_id', 'user_id'], []),
    ('bank_accounts', ['account_id', 'item_id', 'name', 'type'],
     ['current_balance', 'available_balance']),
    ('bank_transactions', ['transaction_id', 'account_id', 'name', 'amount', 'date', 'pending'],
     ['amount', 'date', 'pending']),
    ('sync_state', ['item_id'], [])
), readable AS (SELECT * FROM dump_lines JOIN rules USING (table_name) WHERE f IS NOT NULL)
SELECT line_id, table_name, 'unreadable' AS rule, '' AS column_name FROM dump_lines WHERE f IS NULL
UNION ALL
SELECT line_id, table_name, 'not_null', c FROM readable, unnest(required) r(c) WHERE f[c] IS NULL
UNION ALL
SELECT line_id, table_name, 'type', c FROM readable, unnest(typed) t(c)
WHERE f[c] IS NOT NULL AND CASE
    WHEN c = 'pending' THEN f[c] IN ('0', '1')
    WHEN c LIKE '%date' THEN strftime(TRY_CAST(f[c] AS DATE), '%Y-%m-%d') = f[c]
    WHEN c LIKE '%ed_at' THEN strftime(TRY_CAST(f[c] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[c]
    ELSE regexp_full_match(f[c], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         AND TRY_CAST(f[c] AS DECIMAL(18, 4)) IS NOT NULL END IS NOT TRUE
