WITH calendar AS (
    SELECT user_id, category,
           strftime(unnest(generate_series(
               date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM categorized_spend
    GROUP BY user_id, category
), monthly AS (
    SELECT user_id, category, month,
           round(coalesce(sum(amount), 0), 2)::DECIMAL(28, 2) AS total_spend
    FROM calendar LEFT JOIN categorized_spend USING (user_id, category, month)
    GROUP BY ALL
)
SELECT *, (total_spend - lag(total_spend) OVER w)::DECIMAL(28, 2) AS spend_change,
       (total_spend - lag(total_spend) OVER w)::DOUBLE / nullif(lag(total_spend) OVER w, 0)::DOUBLE
           AS change_ratio
FROM monthly
WINDOW w AS (PARTITION BY user_id, category ORDER BY month)
