SELECT account_id, item_id, name, official_name, type, subtype, mask, current_balance,
       available_balance, iso_currency_code, snapshot_seq
FROM (SELECT *, 0 AS turn FROM bank_accounts UNION ALL BY NAME SELECT * FROM valid_accounts)
QUALIFY turn = max(turn) OVER (PARTITION BY account_id)
