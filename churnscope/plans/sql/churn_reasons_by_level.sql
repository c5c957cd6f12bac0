-- churn_reasons_by_level, over the views of common/events.sql
SELECT date_trunc('month', l.date + INTERVAL 5 HOUR) AS month, l.level, count(*) AS logins,
       count(DISTINCT c.account) AS churned_accounts, count(c.account) / count(*) AS churn_share
FROM (SELECT DISTINCT account, date, level FROM login WHERE account IS NOT NULL AND date IS NOT NULL) l
LEFT JOIN churn_event c ON c.account = l.account AND c.churn_date = l.date
GROUP BY 1, 2
