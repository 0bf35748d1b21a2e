WITH counted AS (
    SELECT user_id, 'accounts' AS dataset, count(account_id) AS rows_uploaded
    FROM app_users LEFT JOIN account_owners USING (user_id) GROUP BY ALL
    UNION ALL
    SELECT user_id, 'transactions', count(transaction_id)
    FROM app_users LEFT JOIN owned USING (user_id) GROUP BY ALL
)
SELECT user_id, dataset, if(rows_uploaded > 0, 'ok', 'no_data') AS status, rows_uploaded,
       if(rows_uploaded > 0, format('{0}/{0}_20260601T130000Z.csv', dataset), NULL) AS export_key,
       export_key || '/user=' || user_id AS location
FROM counted
