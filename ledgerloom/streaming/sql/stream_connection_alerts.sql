SELECT item_id, snapshot_seq, user_id, fetched_at,
       lag(status, 1, 'ok') OVER (PARTITION BY item_id ORDER BY snapshot_seq) AS previous_status,
       status, error_code
FROM landed_responses JOIN bank_links USING (item_id)
QUALIFY status <> previous_status
