WITH firsts AS (
    SELECT transaction_id, min(turn) AS turn FROM unread_entries WHERE op <> 'removed' GROUP BY ALL
)
SELECT transaction_id,
       coalesce(t.id, (SELECT greatest(max(id), 0) FROM bank_transactions)
                      + row_number() OVER (PARTITION BY t.id IS NULL ORDER BY turn)) AS id,
       s.* EXCLUDE (transaction_id)
FROM synced_ledger s LEFT JOIN bank_transactions t USING (transaction_id)
LEFT JOIN firsts USING (transaction_id)
