-- province_report, over the views of common/events.sql
SELECT province, signups, active_users FROM (
SELECT date_trunc('year', u.date + INTERVAL 5 HOUR) AS year, u.province,
       count(DISTINCT u.account) AS signups,
       count(DISTINCT u.account) - count(DISTINCT c.account) AS active_users
FROM user_location u LEFT JOIN (SELECT DISTINCT account FROM churn_event) c ON c.account = u.account
GROUP BY 1, 2) WHERE year = TIMESTAMP '2019-01-01 00:00:00' ORDER BY province NULLS LAST
