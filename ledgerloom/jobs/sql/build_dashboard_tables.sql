WITH report_rows(user_id, report, total, counted) AS (
    SELECT user_id, 'dashboard_summary', sum(if(amount > 0 AND NOT pending, amount, 0)),
           count(amount)
    FROM app_users LEFT JOIN owned USING (user_id) GROUP BY user_id
    UNION ALL
    SELECT user_id, 'spend_by_month', sum(amount), count(*) FROM spend GROUP BY user_id, month
    UNION ALL
    SELECT user_id, 'spend_by_day', total_spend, transaction_count FROM daily_spend
    UNION ALL
    SELECT user_id, 'spend_by_merchant', total_spend, transaction_count FROM ranked_merchants
    UNION ALL
    SELECT user_id, 'spend_by_amount_bucket', sum(amount), count(*)
    FROM spend GROUP BY user_id, amount - amount % 10
    UNION ALL
    SELECT user_id, 'top_merchants', total_spend, transaction_count
    FROM ranked_merchants WHERE position <= 10
    UNION ALL
    SELECT user_id, 'recent_transactions', NULL, NULL
    FROM owned QUALIFY row_number() OVER (PARTITION BY user_id) <= 25
    UNION ALL
    SELECT user_id, 'account_balances', NULL, NULL FROM account_owners
)
SELECT user_id, report, count(*) AS row_count, sum(round(total, 2))::DECIMAL(28, 2) AS total_spend,
       sum(counted)::BIGINT AS transaction_count
FROM report_rows
GROUP BY ALL
