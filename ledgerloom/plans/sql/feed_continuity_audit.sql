WITH judged AS (
    SELECT *,
           landed_at > min(landed_at) OVER (PARTITION BY item_id ORDER BY page_seq DESC) AS is_late,
           page_seq > min(page_seq) OVER (PARTITION BY item_id) AND request_cursor <> ''
           AND NOT EXISTS (
               SELECT 1 FROM feed_pages e WHERE e.item_id = p.item_id AND e.page_seq < p.page_seq
               AND p.request_cursor IN (e.request_cursor, e.next_cursor)) AS is_break
    FROM landed_pages p
)
SELECT item_id, count(*) AS page_count,
       (SELECT count(*) FROM feed_pages c WHERE c.item_id = j.item_id) - count(*) AS extra_copies,
       count(error_code) AS error_pages, count(*) FILTER (is_late) AS late_pages,
       count(*) FILTER (is_break) AS cursor_breaks,
       last(has_more ORDER BY page_seq) FILTER (error_code IS NULL) IS TRUE AS open_run
FROM judged j
GROUP BY item_id
