WITH closed AS (
    SELECT item_id, max(page_seq) AS closing_seq
    FROM unread WHERE error_code IS NULL AND has_more IS NOT TRUE GROUP BY ALL
)
SELECT item_id,
       coalesce((SELECT next_cursor FROM unread p
                 WHERE p.item_id = c.item_id AND page_seq <= closing_seq AND error_code IS NULL
                   AND next_cursor IS NOT NULL ORDER BY page_seq DESC LIMIT 1),
                transactions_cursor) AS transactions_cursor,
       coalesce(closing_seq, last_page_seq) AS last_page_seq
FROM sync_state FULL JOIN closed c USING (item_id)
