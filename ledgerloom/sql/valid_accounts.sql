-- The account entries of known links that can be applied; `turn` is their order.
SELECT *, row_number() OVER (ORDER BY requested_item_id, snapshot_seq, position) AS turn
FROM listed_accounts
WHERE account_id <> '' AND name IS NOT NULL AND type IS NOT NULL AND item_id IS NOT NULL
  AND requested_item_id IN (SELECT item_id FROM bank_links)
