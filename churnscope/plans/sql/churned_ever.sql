-- churned_ever, over the views of common/events.sql
SELECT account, bool_or(is_churn) AS churned FROM login_churn_flags GROUP BY 1
