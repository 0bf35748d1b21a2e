WITH RECURSIVE posted AS MATERIALIZED (
    SELECT account_id, a.id, item_id, type, mask, t.date, t.amount, t.name
    FROM bank_transactions t JOIN bank_accounts a USING (account_id) WHERE NOT pending
), twins AS MATERIALIZED (
    SELECT a.account_id, b.account_id AS twin
    FROM posted a JOIN posted b USING (type, mask, date, amount, name)
    WHERE a.item_id <> b.item_id
    GROUP BY ALL HAVING count(DISTINCT (date, amount, name)) >= 3
), reached AS (
    SELECT * FROM twins
    UNION SELECT r.account_id, t.twin FROM reached r JOIN twins t ON t.account_id = r.twin
), members AS (
    SELECT account_id, min(twin) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
), judged AS (
    SELECT *, id > min(id) OVER (PARTITION BY group_id, date, amount, name) AS is_repeat
    FROM members JOIN posted USING (account_id)
)
SELECT account_id, group_id, group_size, count(*) FILTER (is_repeat) AS repeated_count,
       round(sum(if(is_repeat AND amount > 0, amount, 0)), 2)::DECIMAL(28, 2) AS repeated_spend
FROM judged
GROUP BY ALL
