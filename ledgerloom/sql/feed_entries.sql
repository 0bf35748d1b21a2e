-- The entries of all successful pages; `turn` is their order of taking effect.
WITH listed AS (
    SELECT item_id, page_seq, 'added' AS op, generate_subscripts(added, 1) AS position,
           unnest(added, recursive := true)
    FROM landed_pages WHERE error_code IS NULL
    UNION ALL BY NAME
    SELECT item_id, page_seq, 'modified' AS op, generate_subscripts(modified, 1) AS position,
           unnest(modified, recursive := true)
    FROM landed_pages WHERE error_code IS NULL
    UNION ALL BY NAME
    SELECT item_id, page_seq, 'removed' AS op, generate_subscripts(removed, 1) AS position,
           unnest(removed, recursive := true)
    FROM landed_pages WHERE error_code IS NULL
)
SELECT * REPLACE (position::INT AS position),
       CASE WHEN coalesce(transaction_id, '') = '' THEN 'transaction_id'
            WHEN op = 'removed' THEN NULL
            WHEN account_id IS NULL THEN 'account_id'
            WHEN name IS NULL THEN 'name'
            WHEN amount IS NULL THEN 'amount'
            WHEN date IS NULL THEN 'date'
            WHEN pending IS NULL THEN 'pending' END AS problem,
       row_number() OVER (
           ORDER BY item_id, page_seq, list_position(['added', 'modified', 'removed'], op), position
       ) AS turn
FROM listed
