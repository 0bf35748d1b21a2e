WITH links AS (
    SELECT *, error_code IS NOT NULL OR (
        SELECT p.error_code FROM landed_pages p WHERE p.item_id = l.item_id
        ORDER BY page_seq DESC LIMIT 1) IS NOT NULL AS is_failing
    FROM checked_links l SEMI JOIN app_users USING (user_id)
), accounts AS (
    SELECT account_id, arg_max(item_id, turn) AS item_id
    FROM (SELECT account_id, item_id, 0 AS turn FROM bank_accounts
          UNION ALL SELECT account_id, item_id, turn FROM valid_accounts
          WHERE requested_item_id IN (SELECT item_id FROM links))
    GROUP BY account_id
), ledger AS (
    SELECT * FROM (SELECT transaction_id, account_id, 0 AS turn, 'stored' AS op
                   FROM bank_transactions
                   UNION ALL SELECT transaction_id, account_id, turn, op
                   FROM unread_entries SEMI JOIN links USING (item_id))
    QUALIFY turn = max(turn) OVER (PARTITION BY transaction_id) AND op <> 'removed'
), figures AS (
    SELECT user_id, is_failing, account_count FROM links
    UNION ALL BY NAME SELECT user_id, added_count, modified_count, removed_count FROM unread
    UNION ALL BY NAME
    SELECT user_id, account_id, transaction_id
    FROM bank_links JOIN accounts USING (item_id) LEFT JOIN ledger USING (account_id)
)
SELECT user_id,
       CASE bool_or(is_failing) WHEN true THEN 'error' WHEN false THEN 'ok' ELSE 'no_items' END
           AS status,
       coalesce(sum(account_count), 0)::BIGINT AS accounts_fetched,
       coalesce(sum(added_count), 0)::BIGINT AS added_count,
       coalesce(sum(modified_count), 0)::BIGINT AS modified_count,
       coalesce(sum(removed_count), 0)::BIGINT AS removed_count,
       count(DISTINCT account_id) AS accounts_exported,
       count(transaction_id) AS transactions_exported
FROM app_users LEFT JOIN figures USING (user_id)
GROUP BY user_id
