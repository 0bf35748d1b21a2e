SELECT u.*, p.user_id IS NOT NULL AS has_profile, p.* EXCLUDE (user_id)
FROM app_users u LEFT JOIN user_profiles p ON p.user_id = u.user_id
