WITH chosen AS (
    SELECT DISTINCT user_id FROM user_requests WHERE kind = 'backfill' AND user_id IS NOT NULL
), working AS (
    SELECT item_id, user_id FROM checked_links WHERE status = 'ok'
), figures AS (
    SELECT user_id, status = 'ok' AS works FROM checked_links SEMI JOIN working USING (user_id)
    UNION ALL BY NAME
    SELECT user_id, added_count, modified_count, removed_count
    FROM landed_pages JOIN working USING (item_id)
    UNION ALL BY NAME
    SELECT user_id, transaction_id
    FROM valid_entries JOIN working USING (item_id)
    ANTI JOIN bank_transactions USING (transaction_id)
    QUALIFY turn = max(turn) OVER (PARTITION BY user_id, transaction_id) AND op <> 'removed'
)
SELECT user_id,
       CASE bool_and(works) WHEN true THEN 'complete' WHEN false THEN 'partial' ELSE 'skipped' END
           AS status,
       count(works) AS cursors_reset, count(*) FILTER (works) AS links_synced,
       coalesce(sum(added_count), 0)::BIGINT AS added_count,
       coalesce(sum(modified_count), 0)::BIGINT AS modified_count,
       coalesce(sum(removed_count), 0)::BIGINT AS removed_count,
       count(transaction_id) AS restored_count
FROM chosen LEFT JOIN figures USING (user_id)
GROUP BY user_id
