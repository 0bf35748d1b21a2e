SELECT *, (SELECT fetched_at FROM landed_responses r
           WHERE r.item_id = l.item_id AND r.error_code IS NULL
           ORDER BY snapshot_seq DESC LIMIT 1) AS last_ok_at
FROM checked_links l
