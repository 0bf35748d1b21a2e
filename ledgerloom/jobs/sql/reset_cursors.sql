SELECT user_id, count(*) AS cursors_reset FROM bank_links GROUP BY user_id
