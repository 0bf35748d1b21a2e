SELECT user_id, coalesce(iso_currency_code, 'unknown') AS currency,
       round(coalesce(sum(current_balance) FILTER (type NOT IN ('credit', 'loan')), 0), 2)
           ::DECIMAL(28, 2) AS assets,
       round(coalesce(sum(current_balance) FILTER (type IN ('credit', 'loan')), 0), 2)
           ::DECIMAL(28, 2) AS debts,
       (assets - debts)::DECIMAL(28, 2) AS net_worth, count(*) AS account_count,
       count(*) - count(current_balance) AS missing_balances
FROM bank_accounts JOIN bank_links USING (item_id)
GROUP BY user_id, currency
