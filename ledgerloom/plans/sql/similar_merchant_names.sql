WITH runs AS (
    SELECT DISTINCT merchant_name, substr(lower(merchant_name), start, 3) AS run
    FROM (SELECT DISTINCT merchant_name FROM bank_transactions),
         unnest(range(1, length(merchant_name) - 1)) s(start)
), sized AS (SELECT *, count(*) OVER (PARTITION BY merchant_name) AS size FROM runs)
SELECT a.merchant_name AS name_a, b.merchant_name AS name_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.run = b.run AND a.merchant_name < b.merchant_name
GROUP BY name_a, name_b, a.size, b.size
HAVING similarity >= 0.75
