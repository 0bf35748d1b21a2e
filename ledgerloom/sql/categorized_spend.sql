-- Spend under its owner's own categories.
SELECT spend.*, coalesce(category, 'Uncategorized') AS category
FROM spend LEFT JOIN category_rules USING (user_id, merchant)
