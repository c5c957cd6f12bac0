-- plan_downgrades, over the views of common/events.sql
, price AS (
    SELECT * FROM (VALUES ('TRIAL', 1), ('BASIC', 2), ('STANDARD', 3), ('PREMIUM', 4), ('ENTERPRISE', 5)) v(plan, place)
), downgrade AS (
    SELECT account, coalesce(details_change_date, date) AS t FROM plan_change
    JOIN price f ON f.plan = details_from JOIN price g ON g.plan = details_to WHERE g.place < f.place
)
SELECT date_trunc('month', t + INTERVAL 5 HOUR) AS month, count(*) AS downgrades, count(DISTINCT account) AS accounts,
       count(DISTINCT account) FILTER (EXISTS (SELECT 1 FROM churn_event c WHERE c.account = d.account
                                               AND c.churn_date BETWEEN d.t AND d.t + INTERVAL 30 DAY)) AS churned_accounts
FROM downgrade d GROUP BY 1
