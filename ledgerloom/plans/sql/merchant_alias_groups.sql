WITH RECURSIVE named AS MATERIALIZED (
    SELECT name, merchant_name FROM bank_transactions WHERE replace(merchant_name, ' ', '') <> ''
), telling AS MATERIALIZED (
    SELECT name, merchant_name FROM named GROUP BY name, merchant_name
    QUALIFY count(*) OVER (PARTITION BY name) <= 5
), counts AS (
    SELECT merchant_name, count(*) AS n FROM named GROUP BY ALL
), reached AS (
    SELECT merchant_name, merchant_name AS alias FROM counts
    UNION
    SELECT r.merchant_name, b.merchant_name
    FROM reached r JOIN telling a ON a.merchant_name = r.alias JOIN telling b ON b.name = a.name
)
SELECT own.merchant_name, first(alias ORDER BY other.n DESC, alias) AS canonical_name,
       count(*) AS group_size, own.n AS transaction_count
FROM reached JOIN counts own USING (merchant_name) JOIN counts other ON other.merchant_name = alias
GROUP BY ALL
