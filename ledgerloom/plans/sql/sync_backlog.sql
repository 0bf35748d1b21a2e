SELECT l.*, count(page_seq) AS unread_pages,
       coalesce(sum(added_count + modified_count + removed_count), 0)::BIGINT AS unread_entries,
       min(fetched_at) AS oldest_unread
FROM link_cursors l LEFT JOIN unread USING (item_id)
GROUP BY ALL
