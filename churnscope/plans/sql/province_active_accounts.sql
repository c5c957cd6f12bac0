-- province_active_accounts, over the views of common/events.sql
SELECT province, count(DISTINCT account) AS accounts FROM expl_signup
WHERE province IS NOT NULL AND account IN (SELECT account FROM retained_logins) GROUP BY 1
