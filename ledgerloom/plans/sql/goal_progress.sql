SELECT user_id,
       round(coalesce(sum(current_balance) FILTER (subtype = 'savings'), 0), 2)::DECIMAL(28, 2)
           AS saved,
       round(coalesce(sum(current_balance) FILTER (type IN ('credit', 'loan')), 0), 2)
           ::DECIMAL(28, 2) AS debt,
       (savings_goal_amount - least(saved, savings_goal_amount))::DECIMAL(28, 4) AS savings_left,
       (savings_goal_date - DATE '2026-06-01')::INT AS days_left,
       savings_left::DOUBLE / if(days_left > 0, days_left, NULL) AS needed_per_day,
       debt::DOUBLE / if(debt_payoff_goal > 0, debt_payoff_goal, NULL)::DOUBLE AS debt_to_goal
FROM user_profiles LEFT JOIN bank_links USING (user_id) LEFT JOIN bank_accounts USING (item_id)
WHERE savings_goal_amount IS NOT NULL OR debt_payoff_goal IS NOT NULL
GROUP BY user_id, savings_goal_amount, savings_goal_date, debt_payoff_goal
