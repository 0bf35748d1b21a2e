WITH running AS (
    SELECT *, sum(amount) OVER (PARTITION BY user_id, category, month ORDER BY date) AS so_far
    FROM categorized_spend JOIN budgets USING (user_id, category)
)
SELECT user_id, category, month, target, min(date) FILTER (so_far > target) AS crossed_on,
       round(arg_min(so_far, date) FILTER (so_far > target), 2)::DECIMAL(28, 2)
           AS spend_at_crossing,
       round(sum(amount), 2)::DECIMAL(28, 2) AS total_spend
FROM running
GROUP BY ALL
HAVING sum(amount) > target
