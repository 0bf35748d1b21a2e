SELECT strftime(landed_at, '%Y-%m') AS month, op, count(*) AS entry_count,
       quantile_disc(delay, 0.5) AS p50, quantile_disc(delay, 0.95) AS p95,
       quantile_disc(delay, 0.99) AS p99, max(delay) AS max_delay
FROM (SELECT op, landed_at, (landed_at::DATE - date)::INT AS delay
      FROM feed_entries JOIN landed_pages USING (item_id, page_seq) WHERE date IS NOT NULL)
GROUP BY ALL
