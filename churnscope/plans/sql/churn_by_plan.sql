-- churn_by_plan, over the views of common/events.sql
SELECT date_trunc('month', churn_date + INTERVAL 5 HOUR) AS month, plan, count(DISTINCT account) AS churned_accounts FROM (
SELECT c.account, c.churn_date,
       (SELECT arg_max(p.plan, (p.at_time, p.rnk, p.plan)) FROM plan_ok p WHERE p.account = c.account AND p.at_time <= c.churn_date) AS plan
FROM churn_event c) GROUP BY 1, 2
