SELECT user_id, fetched_at::DATE AS date, count(*) AS page_count, count(error_code) AS error_pages,
       sum(added_count)::BIGINT AS added_count, sum(modified_count)::BIGINT AS modified_count,
       sum(removed_count)::BIGINT AS removed_count
FROM landed_pages JOIN bank_links USING (item_id)
GROUP BY ALL
