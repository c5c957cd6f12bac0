-- dashboard_reports, over the views of common/events.sql
SELECT 'monthly_churn_count' AS report, (SELECT count(*) FROM (SELECT date_trunc('month', churn_date + INTERVAL 5 HOUR) AS month, count(DISTINCT account) AS churned_accounts
FROM churn_event GROUP BY 1 ORDER BY 1)) AS row_count UNION ALL SELECT 'monthly_churn_rate' AS report, (SELECT count(*) FROM (SELECT a.month, CAST(coalesce(c.n, 0) AS DOUBLE) / nullif(a.accounts, 0) AS churn_rate
FROM (SELECT date_trunc('month', date + INTERVAL 5 HOUR) AS month, count(DISTINCT account) AS accounts FROM login GROUP BY 1) a
LEFT JOIN (SELECT date_trunc('month', churn_date + INTERVAL 5 HOUR) AS month, count(DISTINCT account) AS n FROM churn_event GROUP BY 1) c
ON a.month = c.month ORDER BY 1 NULLS LAST)) AS row_count UNION ALL SELECT 'plan_signups' AS report, (SELECT count(*) FROM (SELECT plan, signups, 100.0 * signups / sum(signups) OVER () AS percent
FROM (SELECT plan, count(DISTINCT account) AS signups FROM signup GROUP BY 1))) AS row_count UNION ALL SELECT 'plan_transitions' AS report, (SELECT count(*) FROM (SELECT p.details_from || ' to ' || p.details_to AS plan_change, count(DISTINCT p.account) AS customers,
       avg(trunc(epoch(p.details_change_date - s.date) / 86400)) AS avg_days_to_change
FROM plan_change p JOIN signup s ON s.account = p.account GROUP BY 1 ORDER BY 1 NULLS LAST)) AS row_count UNION ALL SELECT 'province_report' AS report, (SELECT count(*) FROM (SELECT province, signups, active_users FROM (
SELECT date_trunc('year', u.date + INTERVAL 5 HOUR) AS year, u.province,
       count(DISTINCT u.account) AS signups,
       count(DISTINCT u.account) - count(DISTINCT c.account) AS active_users
FROM user_location u LEFT JOIN (SELECT DISTINCT account FROM churn_event) c ON c.account = u.account
GROUP BY 1, 2) WHERE year = TIMESTAMP '2019-01-01 00:00:00' ORDER BY province NULLS LAST)) AS row_count
