-- warehouse_refresh, over the views of common/events.sql
SELECT 'logs' AS table_name, (SELECT count(*) FROM (SELECT * FROM events)) AS row_count UNION ALL SELECT 'signup' AS table_name, (SELECT count(*) FROM (SELECT * FROM signup)) AS row_count UNION ALL SELECT 'login' AS table_name, (SELECT count(*) FROM (SELECT * FROM login)) AS row_count UNION ALL SELECT 'plan_change' AS table_name, (SELECT count(*) FROM (SELECT * FROM plan_change)) AS row_count UNION ALL SELECT 'churn_event' AS table_name, (SELECT count(*) FROM (SELECT * FROM churn_event)) AS row_count UNION ALL SELECT 'user_location' AS table_name, (SELECT count(*) FROM (SELECT * FROM user_location)) AS row_count UNION ALL SELECT 'province_by_year' AS table_name, (SELECT count(*) FROM (SELECT * FROM (SELECT date_trunc('year', u.date + INTERVAL 5 HOUR) AS year, u.province,
       count(DISTINCT u.account) AS signups,
       count(DISTINCT u.account) - count(DISTINCT c.account) AS active_users
FROM user_location u LEFT JOIN (SELECT DISTINCT account FROM churn_event) c ON c.account = u.account
GROUP BY 1, 2))) AS row_count
