SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY m.position)::INT AS position,
       merchant, total_spend, transaction_count,
       (SELECT category FROM category_rules r WHERE r.merchant = m.merchant
        GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS common_category
FROM ranked_merchants m ANTI JOIN category_rules USING (user_id, merchant)
WHERE user_id IN (SELECT user_id FROM budgets)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY m.position) <= 5
