SELECT user_id, email, created_at FROM app_users
