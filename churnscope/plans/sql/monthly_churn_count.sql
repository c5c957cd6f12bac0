-- monthly_churn_count, over the views of common/events.sql
SELECT date_trunc('month', churn_date + INTERVAL 5 HOUR) AS month, count(DISTINCT account) AS churned_accounts
FROM churn_event GROUP BY 1 ORDER BY 1
