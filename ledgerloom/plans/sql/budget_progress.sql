SELECT *, (target - total_spend)::DECIMAL(28, 4) AS remaining,
       total_spend::DOUBLE / nullif(target, 0)::DOUBLE AS share_used,
       total_spend > target AS over_budget
FROM (
    SELECT user_id, category, target,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(28, 2) AS total_spend,
           count(amount) AS transaction_count
    FROM budgets
    LEFT JOIN (SELECT * FROM categorized_spend WHERE month = '2026-04') USING (user_id, category)
    GROUP BY ALL
)
