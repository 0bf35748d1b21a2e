SELECT DISTINCT user_id, date,
       round(sum(amount) OVER (PARTITION BY user_id, date), 2)::DECIMAL(28, 2) AS day_spend,
       round(sum(amount) OVER (w RANGE INTERVAL 6 DAY PRECEDING), 2)::DECIMAL(28, 2) AS spend_7d,
       round(sum(amount) OVER (w RANGE INTERVAL 29 DAY PRECEDING), 2)::DECIMAL(28, 2) AS spend_30d,
       round(sum(amount) OVER (PARTITION BY user_id, month ORDER BY date), 2)::DECIMAL(28, 2)
           AS month_to_date
FROM spend
WINDOW w AS (PARTITION BY user_id ORDER BY date)
