SELECT user_id, if(count(item_id) > 0, 'linked', 'no_items') AS status, count(item_id) AS link_count
FROM app_users LEFT JOIN bank_links USING (user_id)
GROUP BY user_id
