-- daily_active_accounts, over the views of common/events.sql
SELECT CAST(date AS DATE) AS day, count(*) AS logins, count(DISTINCT account) AS accounts FROM dl GROUP BY 1
