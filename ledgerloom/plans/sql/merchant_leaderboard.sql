SELECT month,
       row_number() OVER (
           PARTITION BY month ORDER BY round(sum(amount), 2) DESC, count(*) DESC, merchant
       )::INT AS position,
       merchant, round(sum(amount), 2)::DECIMAL(28, 2) AS total_spend,
       count(*) AS transaction_count, count(DISTINCT user_id) AS user_count,
       sum(amount)::DOUBLE / (sum(sum(amount)) OVER (PARTITION BY month))::DOUBLE AS spend_share
FROM spend
GROUP BY month, merchant
QUALIFY position <= 100
