WITH active AS (
    SELECT item_id, user_id, date, lead(date) OVER (PARTITION BY item_id ORDER BY date) AS resumed
    FROM owned JOIN bank_accounts USING (account_id)
    GROUP BY item_id, user_id, date
)
SELECT item_id, date + 1 AS gap_start, user_id, coalesce(resumed - 1, latest) AS gap_end,
       (gap_end - gap_start + 1)::INT AS gap_days, resumed IS NULL AS ongoing
FROM (SELECT *, (SELECT max(date) FROM bank_transactions) AS latest FROM active)
WHERE gap_days >= 30
