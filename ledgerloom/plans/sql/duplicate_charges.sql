SELECT transaction_id, arg_min(transaction_id, id) OVER w AS original_transaction_id, user_id,
       account_id, date, merchant, amount, count(*) OVER w AS group_size
FROM spend
WINDOW w AS (PARTITION BY account_id, date, merchant, amount)
QUALIFY id > min(id) OVER w
