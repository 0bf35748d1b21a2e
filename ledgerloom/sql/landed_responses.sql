-- Each account response once, with what it says about its link.
SELECT DISTINCT *,
       CASE WHEN error_code IS NULL THEN 'ok'
            WHEN contains(error_code, 'ITEM_LOGIN_REQUIRED') THEN 'needs_reauth'
            ELSE 'error' END AS status
FROM account_responses
