SELECT transaction_id, (row_number() OVER w)::INT AS version, op, amount, date, pending,
       merchant_name, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       (amount::DECIMAL(28, 4) - lag(amount) OVER w)::DECIMAL(28, 4) AS amount_change
FROM valid_entries JOIN landed_pages USING (item_id, page_seq)
WINDOW w AS (PARTITION BY transaction_id ORDER BY turn)
