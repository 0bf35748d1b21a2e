-- Each dumped line with its values `f` as text, which is null if the line is unreadable.
SELECT line_id, table_name, key_column,
       CASE WHEN key_column IS NOT NULL AND json_valid(record) THEN
           CASE WHEN json_type(record) = 'OBJECT' THEN record::JSON::MAP(TEXT, TEXT) END END AS f,
       f[key_column] AS line_key
FROM legacy_rows
LEFT JOIN (VALUES ('app_users', 'user_id'), ('user_profiles', 'user_id'), ('bank_links', 'item_id'),
                  ('bank_accounts', 'account_id'), ('bank_transactions', 'transaction_id'),
                  ('sync_state', 'item_id')) core(table_name, key_column) USING (table_name)
