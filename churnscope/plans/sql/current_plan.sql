-- current_plan, over the views of common/events.sql
, accts AS (SELECT account FROM signup UNION SELECT account FROM plan_change),
best AS (SELECT account, arg_max(plan, (at_time, rnk, plan)) AS plan, max(at_time) AS since FROM plan_ok
         WHERE at_time <= (SELECT max(wall) FROM ev) GROUP BY 1)
SELECT a.account, b.plan, b.since FROM accts a LEFT JOIN best b ON a.account = b.account
