SELECT user_id, sum(added_count)::BIGINT AS added_count,
       sum(modified_count)::BIGINT AS modified_count, sum(removed_count)::BIGINT AS removed_count
FROM unread
GROUP BY user_id
