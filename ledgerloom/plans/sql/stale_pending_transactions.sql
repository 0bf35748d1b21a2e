WITH stale AS (
    SELECT *, (max(date) OVER (PARTITION BY account_id) - date)::INT AS age_days
    FROM owned WHERE amount > 0
    QUALIFY pending AND age_days > 7
)
SELECT s.transaction_id, s.user_id, s.merchant, s.date, s.amount, age_days,
       p.transaction_id AS posted_transaction_id, p.amount AS posted_amount
FROM stale s
LEFT JOIN spend p ON p.account_id = s.account_id AND p.merchant = s.merchant
    AND p.date - s.date BETWEEN 0 AND 7 AND abs(p.amount - s.amount)::DECIMAL(28, 4) * 4 <= s.amount
QUALIFY row_number() OVER (
    PARTITION BY s.transaction_id ORDER BY abs(p.amount - s.amount), p.date, p.id) = 1
