-- churn_by_cohort_month, over the views of common/events.sql
, c AS (SELECT account, date_trunc('month', min(date) + INTERVAL 5 HOUR) AS cohort_month FROM signup WHERE date IS NOT NULL GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_accounts FROM c GROUP BY 1),
ch AS (SELECT DISTINCT account, date_trunc('month', churn_date + INTERVAL 5 HOUR) AS churn_month FROM churn_event)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, ch.churn_month) AS INTEGER) AS months_since,
       count(*) AS churned_accounts, sz.cohort_accounts, CAST(count(*) AS DOUBLE) / sz.cohort_accounts AS churn_share
FROM ch JOIN c USING (account) JOIN sz USING (cohort_month)
WHERE ch.churn_month >= c.cohort_month GROUP BY 1, 2, sz.cohort_accounts
