-- signup_without_login, over the views of common/events.sql
SELECT account, min(date) AS first_signup, count(*) AS signup_rows FROM signup
WHERE account NOT IN (SELECT account FROM login WHERE account IS NOT NULL) GROUP BY 1
