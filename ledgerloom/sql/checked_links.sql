-- Each link with its newest account response, if it has one.
SELECT item_id, user_id, coalesce(status, 'unchecked') AS status, error_code,
       if(status = 'ok', coalesce(len(accounts), 0), NULL) AS account_count,
       fetched_at AS checked_at
FROM bank_links LEFT JOIN landed_responses USING (item_id)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY snapshot_seq DESC) = 1
