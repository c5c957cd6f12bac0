-- reactivations, over the views of common/events.sql
SELECT c.account, c.churn_date, min(dl.date) AS return_date, CAST(trunc(epoch(min(dl.date) - c.churn_date) / 86400) AS BIGINT) AS gap_days
FROM churn_event c JOIN dl ON dl.account = c.account AND dl.date > c.churn_date GROUP BY 1, 2
