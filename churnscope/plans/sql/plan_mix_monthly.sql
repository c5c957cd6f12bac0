-- plan_mix_monthly, over the views of common/events.sql
SELECT date_trunc('month', date + INTERVAL 5 HOUR) AS month, plan, count(DISTINCT account) AS accounts FROM (
SELECT l.account, l.date,
       (SELECT arg_max(p.plan, (p.at_time, p.rnk, p.plan)) FROM plan_ok p WHERE p.account = l.account AND p.at_time <= l.date) AS plan
FROM dl l) GROUP BY 1, 2
