WITH latest AS (
    SELECT * FROM profile_forms SEMI JOIN app_users USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT * FROM user_profiles ANTI JOIN latest USING (user_id)
UNION ALL
SELECT latest.* EXCLUDE (request_id, requested_at), profile_photo_url, requested_at
FROM latest LEFT JOIN user_profiles USING (user_id)
