WITH run_1 AS (
    SELECT *, max(page_seq) FILTER (error_code IS NULL AND has_more IS NOT TRUE)
              OVER (PARTITION BY item_id) AS closing_seq
    FROM unread WHERE landed_at < '2026-05-22'
), state_1 AS (
    SELECT item_id, coalesce(max(closing_seq), any_value(last_page_seq)) AS saved_seq,
           coalesce(arg_max(next_cursor, page_seq)
                    FILTER (error_code IS NULL AND page_seq <= closing_seq),
                    any_value(transactions_cursor)) AS saved_cursor
    FROM link_cursors LEFT JOIN run_1 USING (item_id) GROUP BY item_id
), run_3 AS (
    SELECT p.*, max(page_seq) FILTER (error_code IS NULL AND has_more IS NOT TRUE)
                OVER (PARTITION BY item_id) AS closing_seq
    FROM landed_pages p JOIN state_1 USING (item_id)
    WHERE (saved_cursor <> '' AND page_seq <= saved_seq) IS NOT TRUE
), state_3 AS (
    SELECT item_id,
           coalesce(arg_max(next_cursor, page_seq)
                    FILTER (error_code IS NULL AND page_seq <= closing_seq),
                    any_value(saved_cursor)) AS transactions_cursor,
           coalesce(max(closing_seq), any_value(saved_seq)) AS last_page_seq
    FROM state_1 LEFT JOIN run_3 USING (item_id) GROUP BY item_id
), ledger AS (
    -- Run 3 applies again all that run 2 did, so run 2 leaves no trace of its own.
    SELECT account_id, amount, pending
    FROM (SELECT *, 0 AS run, 0 AS turn, 'stored' AS op FROM bank_transactions
          UNION ALL BY NAME
          SELECT *, 1 AS run FROM valid_entries SEMI JOIN run_1 USING (item_id, page_seq)
          UNION ALL BY NAME
          SELECT *, 3 AS run FROM valid_entries SEMI JOIN run_3 USING (item_id, page_seq))
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY run DESC, turn DESC) = 1
        AND op <> 'removed'
), figures AS (
    SELECT item_id, 1 AS reread FROM run_3 WHERE landed_at < '2026-05-27'
    UNION ALL BY NAME
    SELECT item_id, 1 AS missed FROM unread ANTI JOIN run_1 USING (item_id, page_seq)
    ANTI JOIN run_3 USING (item_id, page_seq)
    UNION ALL BY NAME
    SELECT item_id, amount, pending FROM ledger JOIN bank_accounts USING (account_id)
)
SELECT state_3.*, count(reread) AS pages_reread, count(missed) AS pages_missed,
       count(amount) AS transaction_count,
       round(sum(if(amount > 0 AND NOT pending, amount, 0)), 2)::DECIMAL(28, 2) AS posted_spend
FROM state_3 LEFT JOIN figures USING (item_id)
GROUP BY ALL
