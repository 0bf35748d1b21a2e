-- The entries of all successful account responses.
SELECT item_id AS requested_item_id, snapshot_seq, position::INT AS position,
       item.item_id AS item_id, a.account_id, a.name, a.official_name, a.type, a.subtype, a.mask,
       a.balances['current'] AS current_balance, a.balances.available AS available_balance,
       a.balances.iso_currency_code
FROM (SELECT *, generate_subscripts(accounts, 1) AS position, unnest(accounts) AS a
      FROM landed_responses WHERE error_code IS NULL)
