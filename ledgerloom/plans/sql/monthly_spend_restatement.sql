SELECT user_id, strftime(date, '%Y-%m') AS month,
       round(sum(if(is_old, amount, 0)), 2)::DECIMAL(28, 2) AS old_total,
       round(sum(if(is_old, 0, amount)), 2)::DECIMAL(28, 2) AS new_total,
       (new_total - old_total)::DECIMAL(28, 2) AS spend_change,
       count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count
FROM (SELECT *, true AS is_old FROM bank_transactions
      UNION ALL BY NAME SELECT *, false AS is_old FROM synced_ledger)
JOIN account_owners USING (account_id)
WHERE amount > 0 AND NOT pending
GROUP BY user_id, month
HAVING old_total <> new_total OR old_count <> new_count
