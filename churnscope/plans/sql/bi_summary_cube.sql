-- bi_summary_cube, over the views of common/events.sql: every login with its dimensions, then all groupings at once
, fp AS (SELECT account, arg_min(province, (date IS NULL, date, province IS NULL, province)) AS province FROM user_location GROUP BY 1)
, facts AS (
    SELECT l.account, date_trunc('month', l.date + INTERVAL 5 HOUR) AS month, fp.province,
           (SELECT arg_max(p.plan, (p.at_time, p.rnk, p.plan)) FROM plan_ok p WHERE p.account = l.account AND p.at_time <= l.date) AS plan,
           c.churn_date IS NOT NULL AS churned
    FROM (SELECT DISTINCT account, date FROM dl WHERE account IS NOT NULL) l
    LEFT JOIN fp ON fp.account = l.account LEFT JOIN churn_event c ON c.account = l.account AND c.churn_date = l.date
)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(province) = 0 THEN 'province' END,
                 CASE WHEN grouping(plan) = 0 THEN 'plan' END) AS grouped_by,
       month, province, plan, count(DISTINCT account) AS active_accounts,
       count(DISTINCT CASE WHEN churned THEN account END) AS churned_accounts
FROM facts GROUP BY CUBE (month, province, plan)
