WITH winners AS (
    SELECT * FROM valid_entries JOIN link_cursors USING (item_id)
    QUALIFY turn = max(turn) OVER (PARTITION BY transaction_id)
)
SELECT w.transaction_id, user_id, item_id, page_seq,
       CASE WHEN op = 'removed' THEN if(t.id IS NOT NULL, 'not_removed', NULL)
            WHEN t.id IS NULL THEN 'missing'
            WHEN (w.account_id, w.name, w.merchant_name, w.amount, w.date, w.pending,
                  w.iso_currency_code, w.unofficial_currency_code) IS DISTINCT FROM
                 (t.account_id, t.name, t.merchant_name, t.amount, t.date, t.pending,
                  t.iso_currency_code, t.unofficial_currency_code) THEN 'different' END AS finding,
       w.amount AS feed_amount, t.amount AS ledger_amount
FROM winners w LEFT JOIN bank_transactions t USING (transaction_id)
WHERE transactions_cursor <> '' AND page_seq <= last_page_seq AND finding IS NOT NULL
