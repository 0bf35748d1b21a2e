WITH payments AS (
    SELECT user_id, merchant, date, sum(amount) AS paid,
           date - lag(date) OVER (PARTITION BY user_id, merchant ORDER BY date) AS gap,
           quantile_disc(sum(amount), 0.5) OVER (PARTITION BY user_id, merchant) AS typical
    FROM spend GROUP BY user_id, merchant, date
)
SELECT user_id, merchant,
       CASE WHEN 4 * count(*) FILTER (gap BETWEEN 6 AND 8) >= 3 * count(gap) THEN 'weekly'
            WHEN 4 * count(*) FILTER (gap BETWEEN 13 AND 15) >= 3 * count(gap) THEN 'fortnightly'
            WHEN 4 * count(*) FILTER (gap BETWEEN 27 AND 33) >= 3 * count(gap) THEN 'monthly'
       END AS cadence,
       count(*) AS payment_count, typical::DECIMAL(28, 4) AS typical_amount,
       min(date) AS first_date, max(date) AS last_date,
       last_date + CASE cadence WHEN 'weekly' THEN 7 WHEN 'fortnightly' THEN 14 ELSE 30 END
           AS next_date
FROM payments
GROUP BY user_id, merchant, typical
HAVING count(*) >= 4 AND cadence IS NOT NULL
   AND 4 * count(*) FILTER (5 * abs(paid - typical) <= typical) >= 3 * count(*)
