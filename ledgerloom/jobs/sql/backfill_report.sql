WITH chosen AS (
    SELECT user_id, reset_cursor IS NOT FALSE AS is_reset
    FROM user_requests WHERE kind = 'backfill' AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY requested_at DESC, request_id DESC) = 1
), links AS (
    SELECT *, (SELECT p.error_code FROM landed_pages p WHERE p.item_id = l.item_id
               ORDER BY page_seq DESC LIMIT 1) AS page_error
    FROM checked_links l JOIN link_cursors USING (item_id, user_id) JOIN chosen USING (user_id)
), replayed AS (
    SELECT landed_pages.*, user_id FROM landed_pages JOIN links USING (item_id)
    WHERE is_reset OR from_start OR page_seq > last_page_seq
), accounts AS (
    SELECT account_id, user_id
    FROM (SELECT account_id, arg_max(item_id, turn) AS item_id
          FROM (SELECT account_id, item_id, 0 AS turn FROM bank_accounts
                UNION ALL SELECT account_id, item_id, turn FROM valid_accounts
                WHERE requested_item_id IN (SELECT item_id FROM links))
          GROUP BY account_id)
    JOIN bank_links USING (item_id)
), ledger AS (
    SELECT * FROM (SELECT *, 0 AS turn, 'stored' AS op FROM bank_transactions
                   UNION ALL BY NAME
                   SELECT * FROM valid_entries SEMI JOIN replayed USING (item_id, page_seq))
    QUALIFY turn = max(turn) OVER (PARTITION BY transaction_id) AND op <> 'removed'
), compared AS (
    SELECT user_id, bool_or(side = 'old') AS was_owned, bool_or(side = 'new') AS is_owned,
           count(DISTINCT (account_id, name, merchant_name, amount, date, pending,
                           iso_currency_code, unofficial_currency_code)) AS versions
    FROM (SELECT *, 'old' AS side FROM owned
          UNION ALL BY NAME SELECT *, 'new' AS side FROM ledger JOIN accounts USING (account_id))
    GROUP BY user_id, transaction_id
), figures AS (
    SELECT user_id, item_id, page_error, account_count FROM links
    UNION ALL BY NAME SELECT user_id, added_count, modified_count, removed_count FROM replayed
    UNION ALL BY NAME SELECT * FROM accounts
    UNION ALL BY NAME SELECT * FROM compared
)
SELECT user_id,
       CASE WHEN count(item_id) = 0 THEN 'no_items'
            WHEN bool_or(contains(page_error, 'ITEM_LOGIN_REQUIRED')) THEN 'needs_reauth'
            WHEN count(page_error) > 0 THEN 'error' ELSE 'ok' END AS status,
       count(item_id) FILTER (is_reset) AS cursors_reset,
       coalesce(sum(added_count), 0)::BIGINT AS added_count,
       coalesce(sum(modified_count), 0)::BIGINT AS modified_count,
       coalesce(sum(removed_count), 0)::BIGINT AS removed_count,
       coalesce(sum(account_count), 0)::BIGINT AS accounts_fetched,
       count(*) FILTER (NOT was_owned) AS rows_gained,
       count(*) FILTER (NOT is_owned) AS rows_lost,
       count(*) FILTER (versions > 1) AS rows_changed,
       if(count(account_id) > 0, 'accounts/accounts_20260601T130000Z.csv', NULL) AS accounts_key,
       if(bool_or(is_owned), 'transactions/transactions_20260601T130000Z.csv', NULL)
           AS transactions_key
FROM chosen LEFT JOIN figures USING (user_id)
GROUP BY user_id
