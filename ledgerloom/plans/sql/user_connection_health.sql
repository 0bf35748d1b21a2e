SELECT user_id, count(item_id) > 0 AS has_link, count(item_id) AS link_count,
       count(*) FILTER (status = 'ok') AS working_count,
       count(*) FILTER (status = 'needs_reauth') AS reauth_count,
       CASE WHEN working_count = 0 THEN 'none' WHEN working_count = link_count THEN 'all'
            ELSE 'partial' END AS health
FROM app_users LEFT JOIN checked_links USING (user_id)
GROUP BY user_id
