SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY date)::INT AS position, date,
       total_spend, transaction_count
FROM (SELECT * FROM daily_spend
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date DESC) <= 10)
