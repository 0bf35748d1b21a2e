-- What becomes of each dumped user.
WITH lines AS (
    SELECT line_id, f['user_id'] AS user_id, f['email'] AS email,
           line_id IN (SELECT line_id FROM valid_lines) AS is_valid
    FROM dump_lines WHERE table_name = 'app_users'
), judged AS (
    SELECT *, email IN (SELECT email FROM app_users) OR EXISTS (
        SELECT 1 FROM lines e WHERE e.is_valid AND e.email = l.email AND e.line_id < l.line_id
    ) AS email_exists
    FROM lines l
)
SELECT line_id, user_id, email,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN email_exists THEN 'email_exists'
            WHEN user_id IN (SELECT user_id FROM app_users) OR EXISTS (
                SELECT 1 FROM judged e WHERE e.is_valid AND NOT e.email_exists
                AND e.user_id = j.user_id AND e.line_id < j.line_id) THEN 'id_clash'
            ELSE 'inserted' END AS outcome
FROM judged j
