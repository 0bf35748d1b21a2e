-- Each user's merchants in display order.
SELECT user_id, merchant, round(sum(amount), 2)::DECIMAL(28, 2) AS total_spend,
       count(*) AS transaction_count,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(sum(amount), 2) DESC, count(*) DESC, merchant
       )::INT AS position
FROM spend
GROUP BY user_id, merchant
