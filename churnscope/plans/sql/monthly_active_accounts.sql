-- monthly_active_accounts, over the views of common/events.sql
SELECT date_trunc('month', date + INTERVAL 5 HOUR) AS month, count(DISTINCT account) AS accounts
FROM login GROUP BY 1
