-- Each page once, with the number of entries that it offers.
SELECT DISTINCT *,
       if(error_code IS NULL, coalesce(len(added), 0), 0) AS added_count,
       if(error_code IS NULL, coalesce(len(modified), 0), 0) AS modified_count,
       if(error_code IS NULL, coalesce(len(removed), 0), 0) AS removed_count
FROM feed_pages
