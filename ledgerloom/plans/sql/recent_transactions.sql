SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY date DESC, id DESC)::INT AS position,
       transaction_id, account_id, name, merchant_name, amount, date, pending, iso_currency_code,
       unofficial_currency_code
FROM owned
QUALIFY position <= 25
