WITH latest AS (
    SELECT * FROM user_requests WHERE kind = 'link' AND user_id <> '' AND item_id <> ''
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT item_id,
       coalesce(l.id, (SELECT greatest(max(id), 0) FROM bank_links) + row_number() OVER (
           PARTITION BY l.id IS NULL ORDER BY requested_at, request_id)) AS id,
       coalesce(latest.user_id, l.user_id) AS user_id
FROM bank_links l FULL JOIN latest USING (item_id)
