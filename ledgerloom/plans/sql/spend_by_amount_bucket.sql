SELECT user_id, bucket_start, bucket_start + 10 AS bucket_end,
       format('${}-${}', bucket_start, bucket_start + 9) AS bucket_label,
       round(sum(amount), 2)::DECIMAL(28, 2) AS total_spend, count(*) AS transaction_count
FROM (SELECT *, (amount - amount % 10)::BIGINT AS bucket_start FROM spend)
GROUP BY ALL
