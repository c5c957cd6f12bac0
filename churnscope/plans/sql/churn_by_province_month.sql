-- churn_by_province_month, over the views of common/events.sql
, fp AS (SELECT account, arg_min(province, (date IS NULL, date, province IS NULL, province)) AS province FROM user_location GROUP BY 1)
SELECT date_trunc('month', c.churn_date + INTERVAL 5 HOUR) AS month, fp.province, count(DISTINCT c.account) AS churned_accounts
FROM churn_event c LEFT JOIN fp ON fp.account = c.account GROUP BY 1, 2
