SELECT transaction_id, user_id, date, amount, count(*) OVER w AS history_count,
       avg(amount) OVER w AS history_mean,
       avg(amount) OVER w + 3 * stddev_pop(amount) OVER w AS threshold
FROM spend
WINDOW w AS (PARTITION BY user_id ORDER BY date
             RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY history_count >= 20 AND amount > threshold + 1e-9
