WITH versions AS (
    SELECT side, strftime(date, '%Y-%m') AS month, transaction_id,
           (account_id, name, merchant_name, amount, date, pending, iso_currency_code,
            unofficial_currency_code) AS fields
    FROM (SELECT 'old' AS side, * FROM bank_transactions
          UNION ALL BY NAME SELECT 'new' AS side, * FROM synced_ledger)
), compared AS (
    SELECT month, count(o.side) AS rows_before,
           count(*) FILTER (o.side IS NULL) AS rows_gained,
           count(*) FILTER (n.side IS NULL) AS rows_lost,
           count(*) FILTER (o.side <> n.side AND o.fields IS DISTINCT FROM n.fields)
               AS rows_changed,
           count(n.side) AS rows_after
    FROM (SELECT * FROM versions WHERE side = 'old') o
    FULL JOIN (SELECT * FROM versions WHERE side = 'new') n USING (month, transaction_id)
    GROUP BY month
), spent AS (
    SELECT strftime(date, '%Y-%m') AS month, count(DISTINCT user_id) AS users, sum(amount) AS amount
    FROM synced_ledger JOIN account_owners USING (account_id)
    WHERE amount > 0 AND NOT pending
    GROUP BY ALL
)
SELECT compared.*, coalesce(users, 0) AS user_count,
       round(coalesce(amount, 0), 2)::DECIMAL(28, 2) AS total_spend,
       rows_gained + rows_lost + rows_changed > 0 AS rewritten
FROM compared LEFT JOIN spent USING (month)
