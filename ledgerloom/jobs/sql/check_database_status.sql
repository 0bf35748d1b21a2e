SELECT (SELECT count(*) FROM app_users) AS user_count,
       (SELECT count(*) FROM bank_links) AS item_count,
       count(*) AS transaction_count, min(date) AS earliest, max(date) AS latest,
       count(*) FILTER (date BETWEEN '2026-04-26' AND '2026-05-02') AS range_count,
       count(DISTINCT date) FILTER (date BETWEEN '2026-04-26' AND '2026-05-02') AS range_days
FROM bank_transactions
