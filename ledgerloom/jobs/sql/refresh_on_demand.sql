WITH chosen AS (
    SELECT DISTINCT user_id FROM user_requests WHERE kind = 'refresh' AND user_id IS NOT NULL
), links AS (
    SELECT item_id FROM bank_links SEMI JOIN chosen USING (user_id)
), accounts AS (
    SELECT account_id, arg_max(item_id, turn) AS item_id
    FROM (SELECT account_id, item_id, 0 AS turn FROM bank_accounts
          UNION ALL SELECT account_id, item_id, turn FROM valid_accounts
          WHERE requested_item_id IN (SELECT item_id FROM links))
    GROUP BY account_id
), ledger AS (
    SELECT transaction_id, account_id, amount, date, pending
    FROM (SELECT *, 0 AS turn, 'stored' AS op FROM bank_transactions
          UNION ALL BY NAME SELECT * FROM unread_entries SEMI JOIN links USING (item_id))
    QUALIFY turn = max(turn) OVER (PARTITION BY transaction_id) AND op <> 'removed'
)
SELECT user_id, count(DISTINCT account_id) AS account_count,
       count(transaction_id) AS transaction_count,
       round(sum(if(amount > 0 AND NOT pending, amount, 0)), 2)::DECIMAL(28, 2)
           AS total_posted_spend,
       round(sum(if(amount > 0 AND pending, amount, 0)), 2)::DECIMAL(28, 2) AS total_pending_spend,
       max(date) AS latest_transaction_date
FROM chosen LEFT JOIN bank_links USING (user_id) LEFT JOIN accounts USING (item_id)
LEFT JOIN ledger USING (account_id)
GROUP BY user_id
