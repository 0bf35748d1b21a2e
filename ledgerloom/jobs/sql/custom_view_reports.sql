WITH asked AS (
    SELECT DISTINCT request_id, user_id, unnest(view_args) FROM user_requests WHERE kind = 'report'
), accepted AS (
    SELECT *, TRY_CAST(start_date AS DATE) AS first_day, TRY_CAST(end_date AS DATE) AS last_day
    FROM asked
    WHERE coalesce(start_date, '') = coalesce(first_day::TEXT, '')
      AND coalesce(end_date, '') = coalesce(last_day::TEXT, '')
)
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY round(sum(amount), 2) DESC, count(*) DESC, merchant
       )::INT AS position,
       user_id, merchant, round(sum(amount), 2)::DECIMAL(28, 2) AS total_spend,
       count(*) AS transaction_count
FROM accepted JOIN owned USING (user_id)
WHERE amount > 0 AND (NOT pending OR lower(include_pending) = 'true')
  AND date BETWEEN coalesce(first_day, date) AND coalesce(last_day, date)
  AND (coalesce(len(merchants), 0) = 0 OR list_contains(merchants, merchant))
GROUP BY request_id, user_id, merchant, max_rows
QUALIFY max_rows IS NULL OR position <= greatest(max_rows, 1)
