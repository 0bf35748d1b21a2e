SELECT * FROM (SELECT 'app_users' AS table_name, user_id, email FROM app_users
               UNION ALL SELECT 'user_profiles', user_id, NULL FROM user_profiles)
WHERE user_id NOT IN (
    SELECT user_id FROM user_requests JOIN app_users USING (user_id) WHERE kind = 'delete')
