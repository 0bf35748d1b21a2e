SELECT r.transaction_id AS refund_id, p.transaction_id AS purchase_id, r.user_id, merchant,
       -r.amount AS refund_amount, p.amount AS purchase_amount,
       (r.date - p.date)::INT AS days_after, p.amount = -r.amount AS is_full
FROM owned r JOIN spend p USING (account_id, merchant)
WHERE r.amount < 0 AND NOT r.pending AND days_after BETWEEN 0 AND 60 AND p.amount >= -r.amount
QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY is_full DESC, p.date DESC, p.id DESC) = 1
