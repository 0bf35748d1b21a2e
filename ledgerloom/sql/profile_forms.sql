-- Each submitted profile form, cleaned.
WITH forms AS (
    SELECT DISTINCT request_id, requested_at, user_id, unnest(profile_form)
    FROM user_requests WHERE kind = 'profile'
), stripped AS (
    SELECT *, list_transform(
        [first_name, last_name, monthly_income, savings_goal_amount, debt_payoff_goal],
        lambda t: nullif(regexp_replace(t, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')
    ) AS texts, list_transform(texts, lambda t: if(
        regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
        TRY_CAST(t AS DECIMAL(18, 4)), NULL)
    ) AS amounts
    FROM forms
)
SELECT request_id, requested_at, user_id, texts[1] AS first_name, texts[2] AS last_name,
       amounts[3] AS monthly_income, amounts[4] AS savings_goal_amount,
       if(regexp_full_match(savings_goal_date, '\d{4}-\d\d-\d\d'),
          TRY_CAST(savings_goal_date AS DATE), NULL) AS savings_goal_date,
       amounts[5] AS debt_payoff_goal,
       coalesce(nullif(preferred_currency, ''), 'USD') AS preferred_currency
FROM stripped
