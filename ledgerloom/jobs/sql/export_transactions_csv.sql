SELECT nullif(COLUMNS(['user_id']), ''), nullif(COLUMNS(['transaction_id']), ''), id,
       nullif(COLUMNS(['account_id', 'name', 'merchant_name']), ''), amount, date, pending,
       nullif(COLUMNS(['iso_currency_code', 'unofficial_currency_code']), '')
FROM owned
