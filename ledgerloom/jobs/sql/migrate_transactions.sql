SELECT * FROM bank_transactions
UNION ALL BY NAME
SELECT * EXCLUDE (line_id),
       (SELECT greatest(max(id), 0) FROM bank_transactions) + row_number() OVER (ORDER BY line_id)
           AS id
FROM dumped_transactions ANTI JOIN bank_transactions USING (transaction_id)
