WITH shown_days AS (
    SELECT 'period_day' AS section, * FROM daily_spend
    WHERE date BETWEEN '2026-04-26' AND '2026-05-02'
    UNION ALL
    SELECT 'last_days', * FROM daily_spend
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date DESC) <= 10
)
SELECT user_id, section,
       row_number() OVER (PARTITION BY user_id, section ORDER BY date)::INT AS position,
       date::TEXT AS label, total_spend, transaction_count
FROM shown_days
UNION ALL
SELECT user_id, 'period_total', 1, NULL, sum(total_spend)::DECIMAL(28, 2),
       sum(transaction_count)::BIGINT
FROM shown_days WHERE section = 'period_day' GROUP BY user_id
UNION ALL
SELECT user_id, 'top_merchants', position, merchant, total_spend, transaction_count
FROM ranked_merchants WHERE position <= 5
UNION ALL
SELECT user_id, 'summary', 1, max(date)::TEXT,
       round(sum(if(amount > 0 AND NOT pending, amount, 0)), 2)::DECIMAL(28, 2), count(*)
FROM owned GROUP BY user_id
