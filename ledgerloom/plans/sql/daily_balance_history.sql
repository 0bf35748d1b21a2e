WITH observed AS (
    SELECT account_id, r.fetched_at::DATE AS seen, user_id, current_balance AS balance
    FROM listed_accounts a
    JOIN landed_responses r ON r.item_id = a.requested_item_id AND r.snapshot_seq = a.snapshot_seq
    JOIN bank_links l ON l.item_id = r.item_id
    WHERE account_id <> '' AND current_balance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, seen ORDER BY r.item_id DESC, r.snapshot_seq DESC, position DESC
    ) = 1
), calendar AS (
    SELECT account_id, unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS date
    FROM observed GROUP BY account_id
)
SELECT c.account_id, date, user_id, balance, (date - seen)::INT AS age_days,
       (balance::DECIMAL(28, 4) - lag(balance) OVER (PARTITION BY c.account_id ORDER BY date))
           ::DECIMAL(28, 4) AS balance_change
FROM calendar c ASOF JOIN observed o ON c.account_id = o.account_id AND date >= seen
