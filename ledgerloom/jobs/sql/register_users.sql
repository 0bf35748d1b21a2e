WITH emails AS (
    SELECT request_id, requested_at,
           nullif(lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '')
               AS email
    FROM (SELECT DISTINCT request_id, requested_at, email FROM user_requests WHERE kind = 'register'
          UNION ALL SELECT NULL, NULL, email FROM app_users)
), judged AS (
    SELECT *, CASE WHEN email IS NULL THEN 'missing_email'
                   WHEN row_number() OVER (
                       PARTITION BY email ORDER BY requested_at NULLS FIRST, request_id) > 1
                   THEN 'already_registered' ELSE 'created' END AS outcome
    FROM emails
), used AS (
    SELECT user_id FROM app_users UNION SELECT user_id FROM user_profiles
    UNION SELECT user_id FROM bank_links UNION SELECT user_id FROM category_rules
    UNION SELECT user_id FROM budgets
    UNION SELECT user_id FROM user_requests WHERE kind = 'delete'
)
SELECT request_id, email, outcome,
       if(outcome = 'created',
          (SELECT coalesce(max(TRY_CAST(user_id AS HUGEINT)), 0) FROM used WHERE user_id ~ '\d+')
          + row_number() OVER (PARTITION BY outcome ORDER BY requested_at, request_id),
          NULL)::TEXT AS user_id
FROM judged
WHERE request_id IS NOT NULL
