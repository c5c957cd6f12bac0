-- monthly_churn_dense, over the views of common/events.sql
SELECT m.month, coalesce(a.ce, 0) AS churn_events, coalesce(a.au, 0) AS active_users,
       CAST(coalesce(a.ce, 0) AS DOUBLE) / nullif(coalesce(a.au, 0), 0) AS churn_rate
FROM (SELECT last_day(CAST(g AS DATE)) AS month FROM (
        SELECT generate_series(min(date_trunc('month', date - INTERVAL 5 HOUR)), max(date_trunc('month', date - INTERVAL 5 HOUR)), INTERVAL 1 MONTH) AS s
        FROM login_churn_flags), unnest(s) AS t(g)) m
LEFT JOIN (SELECT last_day(CAST(date - INTERVAL 5 HOUR AS DATE)) AS month, count(*) FILTER (WHERE is_churn) AS ce, count(DISTINCT account) AS au
           FROM login_churn_flags GROUP BY 1) a ON a.month = m.month ORDER BY 1
