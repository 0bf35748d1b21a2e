WITH chosen AS (
    SELECT user_id, reset_cursor FROM user_requests WHERE kind = 'backfill'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY requested_at DESC, request_id DESC) = 1
), replayed AS (
    SELECT e.* FROM valid_entries e JOIN link_cursors USING (item_id) JOIN chosen USING (user_id)
    WHERE reset_cursor IS NOT FALSE OR from_start OR page_seq > last_page_seq
), latest AS (
    SELECT *, max(id) OVER w AS stored_id, min(turn) FILTER (op <> 'removed') OVER w AS first_turn
    FROM (SELECT *, 0 AS turn, 'stored' AS op FROM bank_transactions
          UNION ALL BY NAME SELECT * FROM replayed)
    WINDOW w AS (PARTITION BY transaction_id)
    QUALIFY turn = max(turn) OVER w AND op <> 'removed'
)
SELECT transaction_id,
       coalesce(stored_id, (SELECT greatest(max(id), 0) FROM bank_transactions)
                + row_number() OVER (PARTITION BY stored_id IS NULL ORDER BY first_turn)) AS id,
       account_id, name, merchant_name, amount, date, pending, iso_currency_code,
       unofficial_currency_code
FROM latest
