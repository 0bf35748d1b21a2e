WITH spans(section, first_date, last_date) AS (
    SELECT 'overall', min(date), max(date) FROM bank_transactions
    UNION SELECT 'range_total', DATE '2026-04-26', DATE '2026-05-02'
    UNION SELECT 'range_day', date, date FROM bank_transactions
          WHERE date BETWEEN '2026-04-26' AND '2026-05-02'
    UNION (SELECT DISTINCT 'recent_day', date, date FROM bank_transactions
           WHERE date >= '2026-04-14' ORDER BY 2 DESC LIMIT 20)
)
SELECT *, (SELECT count(*) FROM bank_transactions WHERE date BETWEEN first_date AND last_date)
              AS transaction_count
FROM spans
