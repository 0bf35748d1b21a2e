SELECT transaction_id, column_name, line_id, d.amount AS legacy_amount, t.amount AS stored_amount
FROM dumped_transactions d JOIN bank_transactions t USING (transaction_id),
     unnest(['account_id', 'name', 'merchant_name', 'amount', 'date', 'pending',
             'iso_currency_code', 'unofficial_currency_code']) c(column_name)
WHERE (to_json(d) ->> column_name) IS DISTINCT FROM (to_json(t) ->> column_name)
