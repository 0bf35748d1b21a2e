SELECT * FROM dumped_users
