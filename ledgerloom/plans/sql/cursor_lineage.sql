WITH RECURSIVE linked AS MATERIALIZED (
    SELECT p.item_id, p.page_seq, max(i.page_seq) AS parent_seq
    FROM landed_pages p
    LEFT JOIN (SELECT * FROM landed_pages WHERE error_code IS NULL AND next_cursor <> ''
               AND next_cursor IS DISTINCT FROM request_cursor) i
        ON i.item_id = p.item_id AND i.next_cursor = p.request_cursor AND i.page_seq < p.page_seq
    WHERE p.error_code IS NULL
    GROUP BY ALL
), walked AS (
    SELECT *, page_seq AS root_seq, 0::BIGINT AS depth FROM linked WHERE parent_seq IS NULL
    UNION ALL
    SELECT c.*, root_seq, depth + 1
    FROM walked w JOIN linked c ON c.item_id = w.item_id AND c.parent_seq = w.page_seq
)
SELECT *, (SELECT count(*) FROM linked c WHERE c.item_id = w.item_id AND c.parent_seq = w.page_seq)
              AS child_count
FROM walked w
