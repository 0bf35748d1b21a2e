WITH latest AS (
    SELECT *, max(id) OVER (PARTITION BY account_id) AS stored_id
    FROM (SELECT *, 0 AS turn FROM bank_accounts UNION ALL BY NAME SELECT * FROM valid_accounts)
    QUALIFY turn = max(turn) OVER (PARTITION BY account_id)
)
SELECT account_id,
       coalesce(stored_id, (SELECT greatest(max(id), 0) FROM bank_accounts)
                + row_number() OVER (PARTITION BY stored_id IS NULL ORDER BY turn)) AS id,
       item_id, name, official_name, type, subtype, mask, current_balance, available_balance,
       iso_currency_code
FROM latest
