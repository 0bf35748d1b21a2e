WITH marked AS (
    SELECT *, count(*) FILTER (error_code IS NULL) OVER w AS successes,
           lead(fetched_at) OVER w AS next_fetch
    FROM landed_pages JOIN bank_links USING (item_id)
    WINDOW w AS (PARTITION BY item_id ORDER BY page_seq)
)
SELECT item_id, min(page_seq) AS first_page_seq, user_id,
       first(fetched_at ORDER BY page_seq) AS started_at, count(*) AS failed_pages,
       last(error_code ORDER BY page_seq) AS last_error,
       last(next_fetch ORDER BY page_seq) AS recovered_at,
       (recovered_at::DATE - started_at::DATE)::INT AS outage_days
FROM marked
WHERE error_code IS NOT NULL
GROUP BY item_id, user_id, successes
