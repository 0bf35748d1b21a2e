SELECT u.user_id,
       (SELECT count(*) FROM account_owners a WHERE a.user_id = u.user_id) AS account_count,
       count(transaction_id) AS transaction_count,
       round(sum(if(amount > 0 AND NOT pending, amount, 0)), 2)::DECIMAL(28, 2)
           AS total_posted_spend,
       round(sum(if(amount > 0 AND pending, amount, 0)), 2)::DECIMAL(28, 2) AS total_pending_spend,
       max(date) AS latest_transaction_date
FROM app_users u LEFT JOIN owned USING (user_id)
GROUP BY u.user_id
