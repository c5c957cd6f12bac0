-- churn_variant_diff, over the views of common/events.sql
SELECT coalesce(w.account, e.account) AS account, coalesce(w.n, 0) AS warehouse_churns, coalesce(e.n, 0) AS exploration_churns
FROM (SELECT account, count(*) AS n FROM churn_event GROUP BY 1) w
FULL JOIN (SELECT account, count(*) AS n FROM login_churn_flags WHERE is_churn GROUP BY 1) e ON w.account = e.account
WHERE coalesce(w.n, 0) <> coalesce(e.n, 0)
