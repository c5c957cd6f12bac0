-- monthly_churn_rate, over the views of common/events.sql
SELECT a.month, CAST(coalesce(c.n, 0) AS DOUBLE) / nullif(a.accounts, 0) AS churn_rate
FROM (SELECT date_trunc('month', date + INTERVAL 5 HOUR) AS month, count(DISTINCT account) AS accounts FROM login GROUP BY 1) a
LEFT JOIN (SELECT date_trunc('month', churn_date + INTERVAL 5 HOUR) AS month, count(DISTINCT account) AS n FROM churn_event GROUP BY 1) c
ON a.month = c.month ORDER BY 1 NULLS LAST
