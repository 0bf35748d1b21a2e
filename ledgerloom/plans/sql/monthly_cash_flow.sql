WITH monthly AS (
    SELECT user_id, month, round(sum(greatest(-amount, 0)), 2)::DECIMAL(28, 2) AS money_in,
           round(sum(greatest(amount, 0)), 2)::DECIMAL(28, 2) AS money_out,
           (money_in - money_out)::DECIMAL(28, 2) AS net
    FROM owned WHERE NOT pending GROUP BY user_id, month
)
SELECT monthly.*,
       (sum(net) OVER (PARTITION BY user_id ORDER BY month))::DECIMAL(28, 2) AS running_net,
       money_out::DOUBLE / if(monthly_income > 0, monthly_income, NULL)::DOUBLE AS income_share
FROM monthly LEFT JOIN user_profiles USING (user_id)
