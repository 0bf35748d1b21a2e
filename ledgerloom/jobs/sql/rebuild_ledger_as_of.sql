SELECT transaction_id, item_id, page_seq, account_id, name, merchant_name, amount, date, pending,
       iso_currency_code, unofficial_currency_code
FROM valid_entries JOIN landed_pages USING (item_id, page_seq)
WHERE landed_at < '2026-05-03'
QUALIFY turn = max(turn) OVER (PARTITION BY transaction_id) AND op <> 'removed'
